"""Column expressions for ranking and Z-ordering."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    get,
    getbit,
    greatest,
    lit,
    log2,
    sequence,
    size,
    when,
)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements below `value` in an ascending array using binary search; 0 for null."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.pow(2, bit).cast("int")
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = floor(log2(greatest(size(sorted_array), lit(1)) + 0.5))
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)


def z_order(ranks: Sequence[Column], num_bits: int) -> Column:
    """Interleave the ranks' bits into a Z-order key. Sorting by it clusters rows on every rank."""
    pairs = ((bit, rank) for bit in range(num_bits) for rank in reversed(ranks))
    return sum(
        getbit(rank, lit(bit)) * lit(1 << n) for n, (bit, rank) in enumerate(pairs)
    )
