"""Test pair counts and exact percentiles against pure Python reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from starloom.operators.cooccurrence import find_frequent_pairs
from starloom.operators.percentiles import exact_percentiles
from tests.shop import collect_row_counts, create_df, values


@pytest.mark.parametrize(
    ("min_support", "large_basket"), [(3, 100), (3, 12), (5, 2), (1, 5)]
)
def test_frequent_pairs_match_reference_for_any_large_basket_threshold(
    spark, scratch, min_support, large_basket
):
    rng = random.Random(7)
    sizes = [*rng.choices(range(1, 7), k=80), 15, 15, 20, 30, 40, 40]
    baskets = [sorted(rng.sample(range(-5, 35), size)) for size in sizes]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_df(spark, "basket bigint, item bigint", rows)
    assert values(
        find_frequent_pairs(basket_items_df, min_support, scratch, large_basket)
    ) == sorted(
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_support
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark, scratch):
    items_df = spark.range(100_000).toDF("item")
    two_item_baskets_df = items_df.selectExpr("item div 2 AS basket", "item")
    basket_items_df = two_item_baskets_df.union(
        items_df.selectExpr("-1L AS basket", "item")
    )
    pairs_df = find_frequent_pairs(basket_items_df, 2, scratch)
    assert values(pairs_df.groupBy("together").count()) == [(2, 50_000)]


@pytest.mark.parametrize("widths", [(1000, 10), (7,)])
def test_exact_percentiles_match_reference_for_any_bucket_widths(
    spark, scratch, widths
):
    rng = random.Random(2)
    percentiles = (1, 50, 90, 100)
    groups = {
        None: [rng.randint(-5000, 5000) for _ in range(1000)],
        "ties": rng.choices([-1, 0, 10], k=70),
        "ten": list(range(10)),
        "one": [2**60],
    }
    rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    df = create_df(
        spark, "name string, v bigint", [*rows, ("ten", None), ("nulls", None)]
    )
    assert collect_row_counts(
        exact_percentiles(df, ["name"], "v", percentiles, widths, scratch)
    ) == Counter(
        (
            name,
            percentile,
            sorted(group_values)[
                math.ceil(Fraction(percentile, 100) * len(group_values)) - 1
            ],
        )
        for name, group_values in groups.items()
        for percentile in percentiles
    )
