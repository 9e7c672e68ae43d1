import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.operators import joins
from starloom.operators.merge import merge_increments, update_from, upsert
from tests.shop import get_final_plan, create_df, values


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled and a 10 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_skew_join_applies_between_aggregations_on_join_key(shuffling):
    facts = shuffling.range(90_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS k", "xxhash64(id) AS v"
    )
    labels = (
        shuffling.range(1000)
        .groupBy(col("id").alias("k"))
        .agg(F.max("id").alias("label"))
    )
    labels = labels.unionByName(labels).groupBy("k").agg(F.max("label").alias("label"))

    def get_aggregation_plan(joined):
        return get_final_plan(joined.groupBy("k").agg(F.max("v"), F.max("label")))

    assert "skew=true" not in get_aggregation_plan(facts.join(labels, "k", "left"))
    assert "skew=true" in get_aggregation_plan(joins.lookup(facts, labels, "k"))


def test_skew_join_applies_to_anti_join_and_subsequent_lookup(shuffling):
    facts = shuffling.range(90_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS k", "xxhash64(id) AS v"
    )
    labels = shuffling.range(1000).selectExpr("id AS k", "id AS label")
    unmatched = joins.anti_join(facts, labels.filter("k > 10"), "k")
    assert get_final_plan(joins.lookup(unmatched, labels, "k")).count("skew=true") == 2


def test_null_safe_key_matching_is_opt_in(spark):
    left = create_df(spark, "k int", [(1,), (2,), (None,)])
    right = create_df(spark, "j int", [(1,), (1,), (None,)])
    assert values(joins.found_in(left, right, {"k": "j"})) == [(1,)]
    assert values(joins.anti_join(left, right, {"k": "j"})) == [(None,), (2,)]
    assert values(joins.anti_join(left, right, {"k": "j"}, nulls_match=True)) == [(2,)]


def test_header_without_lines_produces_one_row(spark):
    lines = create_df(spark, "k int, item string", [(1, "a"), (1, "a"), (3, "c")])
    headers = create_df(spark, "k int, note string", [(1, "x"), (2, "y")])
    joined = joins.join_headers_to_lines(lines, headers, "k")
    assert values(joined) == [(1, "a", "x"), (1, "a", "x"), (2, None, "y")]


def test_batch_range_filter_is_pushed_down_to_scan(spark, scratch):
    filtered = joins.filter_to_batch_range(
        scratch.save(spark.range(100)), spark.range(40, 43), "id"
    )
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in get_final_plan(
        filtered
    )
    assert joins.filter_to_batch_range(spark.range(100), spark.range(0), "id").isEmpty()


@pytest.mark.parametrize("backdate_first", [True, False])
def test_as_of_lookup_matches_brute_force_search(spark, scratch, backdate_first):
    rng = random.Random(5)
    block_size = joins.VERSIONS_PER_BLOCK
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(300)]
    version_counts = (
        1,
        2,
        block_size - 1,
        block_size,
        block_size + 1,
        2 * block_size,
        5 * block_size + 3,
    )
    effective_dates = {
        entity: rng.sample(days[10:-10], count)
        for entity, count in enumerate(version_counts)
    }
    probes = [
        (entity, day)
        for entity in (*effective_dates, 99, None)
        for day in (*days, None)
    ]

    def get_expected_effective_date(entity, day):
        if entity not in effective_dates or day is None:
            return None
        fallback_date = min(effective_dates[entity]) if backdate_first else None
        return max(
            (start for start in effective_dates[entity] if start <= day),
            default=fallback_date,
        )

    result = joins.lookup_as_of(
        create_df(spark, "id int, day date", probes),
        create_df(
            spark,
            "id int, effective_date date",
            [(e, d) for e in effective_dates for d in effective_dates[e]],
        ),
        "id",
        "day",
        scratch,
        backdate_first,
    ).collect()
    assert len(result) == len(probes)
    assert all(
        row.effective_date == get_expected_effective_date(row.id, row.day)
        for row in result
    )


def test_upsert_inserts_replaces_and_deletes(spark):
    target = create_df(spark, "k int, v int", [(1, 10), (2, 20), (None, 30)])
    changes = create_df(spark, "k int, v int", [(2, -1), (None, 31), (4, 40)])
    assert values(upsert(target, changes, ["k"], col("v") < 0)) == [
        (None, 31),
        (1, 10),
        (4, 40),
    ]


def test_update_from_changes_only_matched_rows(spark):
    target = create_df(spark, "k int, v int", [(1, 10), (2, 20), (3, 30)])
    source = create_df(spark, "k int, extra int", [(1, 5), (2, None), (9, 5)])
    updated = update_from(target, source, "k", {"v": expr("v + extra")})
    assert values(updated) == [(1, 15), (2, None), (3, 30)]


def test_merge_increments_sums_by_default_and_matches_null_keys(spark):
    target = create_df(spark, "k int, total int, last int", [(None, 1, 5), (1, 2, 6)])
    increments = create_df(
        spark, "k int, total int, last int", [(None, 10, 4), (2, 20, 7)]
    )
    merged = merge_increments(target, increments, ["k"], {"last": F.max})
    assert values(merged) == [(None, 11, 5), (1, 2, 6), (2, 20, 7)]
