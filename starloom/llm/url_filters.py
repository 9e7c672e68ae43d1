"""Filtering web pages by editorial rules and by host reputation. Built-in functions only.

The share of bad pages on a host has a beta prior centred on the estimate for its registered domain,
whose own prior is centred on that for its suffix, and so on up to all pages. How strong each prior
is comes from the data: the more siblings differ beyond chance, the weaker it is. A host is blocked
when a lower bound of its posterior is above the tolerated share, so a few bad pages do not condemn
a host in a good domain, and a new host in a bad domain starts with its neighbours' record.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    when,
)

from starloom.llm.tasks import Workspace, persist_result
from starloom.llm.words import WORD_PATTERN
from starloom.operators.joins import lookup

# Common public suffixes of two labels. Any other suffix is a host's last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

# Words that are typical of spam. One says little about a page, but much if most of a host has one.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# A prior counts for this many pages at least and at most, and for the middle one without evidence.
_WEAKEST_PRIOR = 1.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0

# Pages of one host are alike. However many it has, they tell its ancestors as much as this many.
_PAGES_PER_HOST = 50


@dataclass(frozen=True)
class UrlPolicy:
    """How addresses are judged.

    Attributes:
        rules: "allow" or "block" by `host/path`. A rule fits its host and all subdomains where the
            path starts with the rule's, and the longest rule that fits decides.
        bad_share, confidence: without a rule, a host is blocked if its share of bad pages is above
            `bad_share` with at least this posterior probability.
    """

    rules: Mapping[str, str] = field(default_factory=dict)
    bad_share: float = 0.5
    confidence: float = 0.9
    two_label_suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES

    def __post_init__(self):
        for rule, verdict in self.rules.items():
            if "/" not in rule or verdict not in ("allow", "block"):
                raise ValueError(f"not a rule: {verdict} {rule}")


def evaluate_urls(
    pages: DataFrame, outcomes: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """For each row: `page_id`, `host`, `path`, the deciding `rule` or null, the `verdict`, and the
    host's posterior `bad_share` with its `lower_bound`.

    `outcomes` has the `url` of labelled pages and whether each was `bad`. Each of its rows is one
    observation, and null labels are left out. Without any, reputation blocks nothing; nor does a
    bound right at the tolerated share.

    A null address, or one without `://`, has an empty host and path, and is judged like any other
    host. Addresses of any length are read whole. Every row is judged, so ids may be null or
    repeated. Other columns are ignored, and an empty table gives no rows.
    """
    addresses = pages.select("page_id", _extract_host(), _extract_path())
    rule, verdict = _longest_matching_rule(policy.rules)
    by_reputation = when(col("lower_bound") > policy.bad_share, "block").otherwise(
        "allow"
    )
    return lookup(
        addresses, compute_host_reputation(pages, outcomes, policy), "host"
    ).select(
        *addresses.columns,
        rule.alias("rule"),
        coalesce(verdict, by_reputation).alias("verdict"),
        "bad_share",
        "lower_bound",
    )


def label_pages_by_content(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS, noisy_share: float = 0.2
) -> DataFrame:
    """Label pages by their `html`, for a crawl that nobody has labelled: `url` and `bad`.

    A page is bad if its visible text has no words, one of `spam_words`, or more than `noisy_share`
    runs of symbols or exclamation marks per word. A page whose `html` is null gets a null label.
    """
    hidden = (
        r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    )
    visible = pages.select("url", regexp_replace("html", hidden, " ").alias("text"))
    spam = "|".join(map(re.escape, spam_words)) or "(?!)"
    counted = visible.select(
        "url",
        regexp_count("text", lit(WORD_PATTERN)).alias("words"),
        regexp_count("text", lit("[#*$%|!]+")).alias("noise"),
        col("text").rlike(rf"(?i)\b(?:{spam})\b").alias("spam"),
    )
    bad = (
        (col("words") == 0) | col("spam") | (col("noise") > noisy_share * col("words"))
    )
    return counted.select("url", bad.alias("bad"))


def compute_host_reputation(
    pages: DataFrame, outcomes: DataFrame, policy: UrlPolicy
) -> DataFrame:
    """The posterior `bad_share` and its `lower_bound` for each `host` of either table."""
    unlabelled = pages.select(_extract_host(), lit(None).cast("boolean").alias("bad"))
    observed = unlabelled.union(
        outcomes.select(_extract_host(), col("bad").cast("boolean"))
    )
    tallies = observed.groupBy("host").agg(
        F.count("bad").alias("n"), count_if("bad").alias("k")
    )
    alike = 1 + (col("n") - 1) / _PAGES_PER_HOST
    tallies = tallies.withColumns(
        {"told_n": col("n") / alike, "told_k": col("k") / alike}
    )
    with Workspace(pages.sparkSession) as work:
        hosts, total = work.save_measured(
            _with_domain_hierarchy(tallies, policy),
            n=F.sum("told_n"),
            k=F.sum("told_k"),
        )
        estimates, parent = None, None
        for level in ("suffix", "domain", "site"):
            nodes = hosts.groupBy(level, *([parent] if parent else []))
            nodes = nodes.agg(
                *(F.sum(count).alias(count) for count in tallies.columns[1:])
            )
            if level != "site":
                nodes = nodes.withColumns({"n": col("told_n"), "k": col("told_k")})
            if parent:
                evidence = ("bad_share * weight AS all_k", "weight AS all_n")
                nodes = lookup(nodes, estimates.selectExpr(parent, *evidence), parent)
            else:
                jeffreys = {
                    "all_k": (total["k"] or 0) + 0.5,
                    "all_n": (total["n"] or 0) + 1,
                }
                nodes = nodes.withColumns(
                    {name: lit(value) for name, value in jeffreys.items()}
                )
            # What a node told its parent is left out of its prior, or it would count twice.
            nodes = nodes.withColumn(
                "prior", expr("(all_k - told_k) / (all_n - told_n)")
            )
            estimates, parent = _apply_shrinkage(nodes, work), level
        bounded = estimates.select("site", "bad_share", _lower_bound(policy.confidence))
        return persist_result(
            lookup(hosts.select("host", "site"), bounded, "site").drop("site")
        )


def _apply_shrinkage(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Add the posterior mean `bad_share` and its `weight`, given `k` bad of `n` and a `prior` mean.

    A beta-binomial share has the variance p (1 - p) (1 / n + (1 - 1 / n) / (strength + 1)). The
    strength is fitted by that moment, with weights by which neither huge nor tiny hosts decide it.
    """

    def weighted_sum(term: str) -> Column:
        return expr(f"sum(if(n > 1, (1 - 1 / n) * ({term}), 0))")

    saved, sums = work.save_measured(
        nodes,
        excess=weighted_sum("pow(k / n - prior, 2) - prior * (1 - prior) / n"),
        room=weighted_sum("prior * (1 - prior) * (1 - 1 / n)"),
    )
    strength = _USUAL_PRIOR
    if sums["room"]:
        correlation = max(sums["excess"] / sums["room"], 1 / (_STRONGEST_PRIOR + 1))
        strength = max(1 / correlation - 1, _WEAKEST_PRIOR)
    weight = col("n") + strength
    mean = (col("k") + strength * col("prior")) / weight
    return saved.withColumns({"bad_share": mean, "weight": weight})


def _lower_bound(confidence: float) -> Column:
    """The better of two guaranteed bounds on a beta quantile: Cantelli's and the sub-Gaussian."""
    mean = col("bad_share")
    spread = 1 / (col("weight") + 1)
    cantelli = F.abs(mean * (1 - mean)) * confidence / (1 - confidence)
    margin = sqrt(spread * least(cantelli, lit(-math.log(1 - confidence) / 2)))
    return greatest(mean - margin, lit(0.0)).alias("lower_bound")


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)


def _extract_host() -> Column:
    return translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase).alias(
        "host"
    )


def _extract_path() -> Column:
    return _extract_url_part(2).alias("path")


def _with_domain_hierarchy(hosts: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Add `site`, the host without user, port and final dot, and its `domain` and `suffix`.

    A numeric address is its own domain, under a suffix that all such addresses share.
    """
    bare = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    last_one, last_two, last_three = (
        substring_index("site", ".", -n) for n in (1, 2, 3)
    )
    numeric = col("site").rlike(r"^(\[.*|[0-9.]+)$")
    is_long = last_two.isin(*policy.two_label_suffixes)
    return hosts.withColumn("site", bare).withColumns(
        {
            "domain": when(numeric, col("site"))
            .when(is_long, last_three)
            .otherwise(last_two),
            "suffix": when(numeric, "/numeric")
            .when(is_long, last_two)
            .otherwise(last_one),
        }
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits `host` and `path`, and its verdict; of two, the longer host's."""
    chosen = when(lit(False), lit(None).cast("array<string>"))
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        on_host = concat(lit("."), "host").endswith(f".{host}")
        on_path = col("path").startswith(f"/{path}")
        chosen = chosen.when(on_host & on_path, lit([rule, rules[rule]]))
    return chosen[0], chosen[1]
