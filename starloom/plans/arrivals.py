"""Watermark tracking for incremental loads, so each run reads only newly arrived data.

A watermark is the latest `extract_date` ingested. That date is read again on the next run because
it may have been incomplete; loads skip the rows they have already ingested.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.sources.warehouse import Transaction, Warehouse


def filter_since_watermark(
    warehouse: Warehouse, mark: str, rows: DataFrame
) -> DataFrame:
    """Return rows extracted on or after the watermark date, or all rows if no watermark is set."""
    watermark = warehouse.mark(mark)
    return rows.filter(f"extract_date >= DATE '{watermark}'") if watermark else rows


@contextmanager
def take_arrivals(
    transaction: Transaction, mark: str, rows: DataFrame
) -> Iterator[DataFrame]:
    """Yield the rows from `filter_since_watermark`, then advance the watermark on successful exit.

    The new watermark is observed during the first job that uses the rows, avoiding an extra source
    scan. The `with` block must therefore run such a job, and it must read every row, as a write does.
    """
    incremental_df = filter_since_watermark(transaction, mark, rows)
    observation = Observation()
    max_extract_date = F.max("extract_date").cast("string").alias("last_day")
    yield incremental_df.observe(observation, max_extract_date)
    try:
        new_watermark = observation.get["last_day"]
    except (KeyError, Py4JJavaError):
        # Spark prunes empty branches from the query plan, along with their observed metrics.
        new_watermark = incremental_df.agg(max_extract_date).first()[0]
    if new_watermark:
        transaction.set_mark(mark, new_watermark)
