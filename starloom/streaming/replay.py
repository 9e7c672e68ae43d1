"""Replay historical extracts through a streaming load, for backfills or testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import Period
from starloom.operators.calendar import get_covering_period
from starloom.session import map_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.rows import union_all
from starloom.streaming.runner import Feed


def replay(
    extracts: Extracts,
    table_names: Sequence[str],
    feed: Feed,
    start_query: Callable[[Feed], StreamingQuery],
    num_periods: int = 3,
) -> None:
    """Write the given tables to the inbox in `extract_date` order, split into equal date ranges.

    The query is started after each range is written and stops once it has caught up, so every
    batch but the first resumes from the checkpoint. The feed must not have an `interval`.
    """

    def write_to_inbox(period: Period, table_name: str) -> None:
        period_df = extracts[table_name].filter(period.covers("extract_date"))
        period_df.write.mode("append").parquet(f"{feed.inbox}/{table_name}")

    extract_dates_df = union_all(
        extracts[table_name].select("extract_date") for table_name in table_names
    )
    for period in get_covering_period(extract_dates_df, "extract_date").split(
        num_periods
    ):
        map_concurrently(extracts.spark, partial(write_to_inbox, period), table_names)
        start_query(feed).awaitTermination()
