"""Quality rules whose cutoffs are certified on labelled documents. Built-in functions only.

Each rule has a nominal limit, and one *level* scales all limits together. For each stratum and
level, an exact binomial test asks whether more than the tolerated share of good documents would be
rejected (Angelopoulos et al., "Learn then Test", 2021). The chance of error is divided among the
strata (Bonferroni). Within a stratum the levels are nested, so testing them from lenient to strict
costs nothing more. Of the certified levels, the one that misjudges the fewest labels is used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    col,
    count_if,
    exp,
    explode,
    expr,
    factorial,
    greatest,
    length,
    lit,
    log,
    log2,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from starloom.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    sanitize_text,
    exclude_documents,
)
from starloom.llm.tasks import Workspace, persist_result
from starloom.llm.words import WORD_PATTERN, extract_words
from starloom.operators.joins import found_in, lookup

# Each rule is a SQL expression over the counts of `text_signals`, with its nominal upper limit.
RULES = {
    "symbols": ("n_symbols / n_words", 0.1),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.25),
    "capitals": ("n_capitals / word_chars", 0.2),
    "exclamations": ("n_exclamations / n_words", 0.1),
    "word_length": ("word_chars / n_words", 12.0),
}

# Level n multiplies the limits by 2 ** (n / 4).
LEVELS = range(-8, 17)
_LEVELS_PER_DOUBLING = 4


@dataclass(frozen=True)
class QualityPolicy:
    """The rules and the guarantee for their cutoffs.

    With probability `confidence`, the rules reject at most the share `false_rejection` of the good
    texts in every stratum at once, among texts that pass the two fixed base rules: `fewest_words`,
    and at most `repeat_percent` of the words in repeated 3-word windows.

    Attributes:
        stratum: the column whose values are certified separately. Null, and all values with fewer
            than `fewest_labels` good labels, are pooled into one stratum. If the pool itself has
            fewer, its level is certified on all labels together: its guarantee is then for the
            labelled texts as a whole, and it still counts as one stratum.
    """

    rules: Mapping[str, tuple[str, float]] = field(default_factory=RULES.copy)
    stratum: str = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95
    fewest_labels: int = 150
    fewest_words: int = 50
    repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """For each row: `doc_id`, the counts of `text_signals`, `base_failed`, `kept`, the rule that it
    comes closest to breaking as `worst_rule`, its `stratum`, and that stratum's `limit_scale`.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. They serve only to certify and
    choose a level. Null labels are left out, each distinct text counts once, and a text that is
    labelled both ways counts as good. Where no level can be certified, as without labels,
    `limit_scale` is null and only the base rules reject. A value right at a limit passes, and of
    equally good levels the one nearest to the nominal limits is used.

    A null or empty text has no words and fails the base rules. Texts of any length are read whole.
    Every row is judged, so ids may be null or repeated. Other columns are ignored, and an empty
    table gives no rows.
    """
    return _apply_quality_rules(docs, labels, policy).drop(*DOC_KEY)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """The unchanged rows of the documents that `judge_quality` never rejects."""
    return exclude_documents(
        docs, _apply_quality_rules(docs, labels, policy).filter("NOT kept")
    )


def compute_text_signals(texts: DataFrame) -> DataFrame:
    """Replace `text`, which must not be null, with the counts that the rules are made of."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    split = texts.withColumns({"words": extract_words("text"), "lines": lines})
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size("repeat_words"),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_exclamations": octet_length("text")
        - octet_length(replace("text", lit("!"))),
    }
    return _with_repeat_words(split).select(
        *texts.drop("text").columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add the positions of the words in 3-word windows that the text has more than once.

    Sorting a text's windows by hash puts equal ones side by side, without a shuffle.
    """
    steps = {
        "windows": """sort_array(transform(
            slice(arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words))),
                  1, greatest(size(words) - 2, 0)),
            (window, i) -> struct(xxhash64(window) AS hash, i AS start)))""",
        "twins": """filter(
            zip_with(windows, slice(windows, 2, size(windows)),
                     (a, b) -> if(a.hash = b.hash, array(a.start, b.start), NULL)),
            pair -> pair IS NOT NULL)""",
        "repeat_words": """array_distinct(flatten(
            transform(array_distinct(flatten(twins)), i -> array(i, i + 1, i + 2))))""",
    }
    for name, expression in steps.items():
        rows = rows.withColumn(name, expr(expression))
    return rows


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    stratum = col(policy.stratum).cast("string").alias("stratum")
    signals = persist_result(
        compute_text_signals(
            docs.select(doc_id(), *key_columns(), stratum, sanitize_text())
        )
    )
    excesses = [
        struct((expr(measure) / limit).alias("excess"), lit(name).alias("rule"))
        for name, (measure, limit) in policy.rules.items()
    ]
    worst = when(col("n_words") > 0, array_max(array(excesses)))
    level = ceil(_LEVELS_PER_DOUBLING * log2(worst["excess"]))
    graded = signals.withColumns(
        {
            "base_failed": (col("n_words") < policy.fewest_words)
            | (100 * col("n_repeat_words") > policy.repeat_percent * col("n_words")),
            "worst_rule": worst["rule"],
            "passes_from": greatest(level, lit(LEVELS[0])),
        }
    )

    verdicts = (
        labels.groupBy(doc_id()).agg((F.max("quality") > 0).alias("good")).dropna()
    )
    holdout = (
        lookup(graded.filter("NOT base_failed"), verdicts, "doc_id", "inner")
        .groupBy("stratum", "text_hash", "passes_from")
        .agg(F.max("good").alias("good"))
    )
    levels = calibrate_levels(
        _with_pooled_fallback(persist_result(holdout), policy), policy
    )
    pooled = levels.filter("stratum IS NULL").agg(F.max("level")).first()[0]
    own = levels.select("stratum", "level", lit(True).alias("has_own"))
    chosen = when(col("has_own"), col("level")).otherwise(lit(pooled).cast("int"))
    passes = chosen.isNull() | (col("passes_from") <= chosen)
    return lookup(graded, own, "stratum").select(
        *graded.drop("passes_from").columns,
        (~col("base_failed") & passes).alias("kept"),
        F.pow(2, chosen / _LEVELS_PER_DOUBLING).alias("limit_scale"),
    )


def _with_pooled_fallback(holdout: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Where the pooled stratum has too few good labels, or none, let all labels stand for it."""
    sizes = holdout.filter("good").groupBy("stratum").count()
    has_own = col("stratum").isNotNull() & (col("count") >= policy.fewest_labels)
    pooled = sizes.filter(~has_own).agg(F.sum("count")).first()[0]
    if pooled and pooled >= policy.fewest_labels:
        return holdout
    together = holdout.groupBy("text_hash", "passes_from").agg(
        F.max("good").alias("good")
    )
    separate = found_in(holdout, sizes.filter(has_own), "stratum")
    return separate.unionByName(together, allowMissingColumns=True)


def calibrate_levels(holdout: DataFrame, policy: QualityPolicy) -> DataFrame:
    """The chosen `level` of each `stratum`, or null; a null stratum stands for the pooled ones.

    `holdout` has a row for each labelled text: its `stratum`, whether it is `good`, and the least
    level at which it passes, `passes_from`.
    """
    with Workspace(holdout.sparkSession) as work:
        tally = work.save(holdout.groupBy("stratum", "good", "passes_from").count())
        sizes = (
            tally.filter("good").groupBy("stratum").agg(F.sum("count").alias("size"))
        )
        stratum = when(col("size") >= policy.fewest_labels, col("stratum"))
        outcomes, measured = work.save_measured(
            lookup(tally, sizes, "stratum")
            .withColumn("level", explode(lit(list(LEVELS))))
            .groupBy(stratum.alias("stratum"), "level")
            .agg(
                expr("sum(if(good, count, 0)) AS n_good"),
                expr(
                    "sum(if(good AND passes_from > level, count, 0)) AS good_rejected"
                ),
                expr("sum(if(good = (passes_from > level), count, 0)) AS misjudged"),
            ),
            strata=count_if(col("level") == LEVELS[0]),
        )
        p_value = binomial_p_value(
            col("good_rejected"), col("n_good"), policy.false_rejection
        )
        certified = p_value <= (1 - policy.confidence) / max(measured["strata"], 1)
        preference = struct("misjudged", F.abs("level"), -col("level"), "level")
        best = F.min(when(certified, preference))
        return persist_result(
            outcomes.groupBy("stratum").agg(best["level"].alias("level"))
        )


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """The chance of so few failures at a rate; 1 if they are not fewer than expected.

    It sums the binomial terms themselves. Those more than 5 * sqrt(trials) below `failures` add up
    to less than exp(-50) by Hoeffding's inequality, which keeps the sum short for any holdout.
    """

    def chance(k: Column) -> Column:
        ways = _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        return exp(ways + k * math.log(rate) + (trials - k) * math.log1p(-rate))

    counts = sequence(greatest(failures - ceil(5 * sqrt(trials)), lit(0)), failures)
    total = aggregate(counts, lit(0.0), lambda so_far, k: so_far + chance(k))
    return when(failures < trials * rate, total).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Beyond 20, the largest factorial that a long holds, Stirling's series is within 1e-12."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * log(x) - x + log(2 * math.pi * x) / 2 + series
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)
