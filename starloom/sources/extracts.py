"""Read source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.model.source import SOURCE_TABLES
from starloom.sources.rows import conform_to_schema, create_empty_df


@dataclass(frozen=True)
class Extracts:
    """Source tables accessed by name, e.g. `extracts["products"]`.

    Attributes:
        folder: Directory containing a `<table>.parquet` file or directory for each table.
        frames: DataFrames from any other Spark reader, conformed to the declared schema by column
            name. If `folder` is not set, tables missing from this mapping are empty.
        last_day: Cutoff date. Rows with a later `extract_date` are filtered out.
    """

    spark: SparkSession
    folder: str | None = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    last_day: date | None = None

    def __getitem__(self, name: str) -> DataFrame:
        table = SOURCE_TABLES[name]
        if name in self.frames:
            df = conform_to_schema(self.frames[name], table)
        elif self.folder:
            df = self.spark.read.schema(table.schema).parquet(
                f"{self.folder}/{name}.parquet"
            )
        else:
            df = create_empty_df(self.spark, table)
        if self.last_day and "extract_date" in table.columns:
            return df.filter(col("extract_date") <= lit(self.last_day))
        return df

    def up_to(self, as_of_date: date) -> Extracts:
        """Return a copy that excludes rows extracted after `as_of_date`."""
        return replace(self, last_day=as_of_date)

    def with_frames(self, **frames: DataFrame) -> Extracts:
        """Return a copy with the given tables overridden, e.g. by a streaming micro-batch."""
        return replace(self, frames={**self.frames, **frames})

    def with_snapshots(self, extract_date: date, **frames: DataFrame) -> Extracts:
        """Override tables with current-state snapshots, such as tables from a live database.

        Each snapshot is tagged with `extract_date`.
        """
        metadata = {"extract_date": lit(extract_date)}
        return self.with_frames(
            **{name: df.withColumns(metadata) for name, df in frames.items()}
        )
