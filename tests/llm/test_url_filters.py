from collections import Counter

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.url_filters import (
    UrlPolicy,
    _lower_bound,
    label_pages_by_content,
    evaluate_urls,
)
from tests.llm.corpus import lower
from tests.shop import collect_row_counts, create_df

# Synthetic URLs covering edge cases in parsing and rule matching.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://telecom/",
    "HTTP://WWW.Example.COM/en/x?a=/b#c",
    "http://awww.example.com/en/",
    "http://example.com/EN/",
    "http://a.www.example.com/en/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://example.com?x=/en/",
    "http://É.net/es/\n/é",
    "a?b://x.net/fr/://y.com/",
    "x://[::1]:8/",
    "http://" + "a." * 50_000 + "net/es/" + "b" * 100_000,
]


def expected_rule_match(page_id, url) -> tuple:
    host_and_path = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.partition('/')[0]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    return page_id, host, path, max(matching_rules, key=len, default=None)


def run_url_filter(spark, urls, outcomes=(), **policy_kwargs):
    pages_df = create_df(spark, "page_id long, url string", urls).selectExpr(
        "*", "1 AS host", "2 AS bad"
    )
    return evaluate_urls(
        pages_df,
        create_df(spark, "url string, bad boolean", outcomes),
        UrlPolicy(**policy_kwargs),
    )


def test_sample_verdicts_match_rules_without_python_udfs(
    spark, sample_dir, written_plans
):
    pages = (
        queries.read_table(spark, sample_dir, "pages")
        .select("page_id", "url")
        .collect()
    )
    actual = queries.query_url_verdicts(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        expected_rule_match(*page) for page in pages
    )
    assert all(row.verdict == queries.URL_RULES[row.rule] for row in actual if row.rule)
    assert written_plans and not any(
        "Python" in plan or "Arrow" in plan for plan in written_plans
    )


def test_handles_edge_case_urls(spark):
    urls = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://a.com/"),
        (None, "http://a.com/"),
    ]
    result_df = run_url_filter(
        spark, urls, [(None, None), (None, True)], rules=queries.URL_RULES
    )
    expected_matches = [expected_rule_match(*url) for url in urls]
    expected_verdicts = Counter(
        (*row, queries.URL_RULES.get(row[3], "allow")) for row in expected_matches
    )
    assert (
        collect_row_counts(result_df.drop("bad_share", "lower_bound"))
        == expected_verdicts
    )


def test_hosts_inherit_domain_reputation(spark):
    def make_outcomes(host, bad_count, good_count):
        return [(f"http://{host}/", True)] * bad_count + [
            (f"http://{host}/", False)
        ] * good_count

    outcomes = make_outcomes("unlucky.fine0.co.uk", 2, 0) + make_outcomes(
        "rotten.fine1.co.uk", 300, 10
    )
    for n in range(8):
        outcomes += make_outcomes(f"h{n}.spam.co.uk", 19, 1)
        outcomes += [
            row for m in range(8) for row in make_outcomes(f"h{m}.fine{n}.co.uk", 5, 95)
        ]
    expected = {
        "new.spam.co.uk": "block",
        "me@h0.spam.co.uk.:8080": "block",
        "rotten.fine1.co.uk": "block",
        "h0.fine1.co.uk": "allow",
        "unlucky.fine0.co.uk": "allow",
        "unknown.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    result_df = run_url_filter(
        spark, [(1, f"http://{host}/") for host in expected], outcomes
    )
    assert dict(result_df.select("host", "verdict").collect()) == expected


def test_lower_bound_is_below_posterior_quantile(spark):
    beta_params = [(0.5, 0.5), (9.5, 0.5), (3.0, 7.0), (60.0, 40.0), (990.0, 10.0)]
    posteriors = [(a / (a + b), a + b) for a, b in beta_params]
    df = create_df(spark, "bad_share double, weight double", posteriors)
    for params, [bound] in zip(beta_params, df.select(_lower_bound(0.9)).collect()):
        quantile = np.quantile(np.random.default_rng(0).beta(*params, 100_000), 0.1)
        assert quantile - 0.15 < bound <= quantile


def test_page_labels_use_only_visible_text(spark):
    expected_labels = {
        "<style>#a{b:1%!}</style><script>a='</p>'||!b</script><!-- ### -->"
        "<p>calm &#233; words": False,
        "<p>BUY!! NOW!! $$$</p>": True,
        "<script>never closed": True,
        "<p>the best Casino-bonus in town": True,
        "<a href='/casino'>a quiet page on adulthood</a>": False,
        None: None,
    }
    pages_df = create_df(
        spark, "url string, html string", [(html, html) for html in expected_labels]
    )
    assert dict(label_pages_by_content(pages_df).collect()) == expected_labels


def test_rejects_malformed_rule():
    with pytest.raises(ValueError, match="not a rule"):
        UrlPolicy({"example.com": "block"})


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).isEmpty()
