"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.sources.files import COMPACT_PARQUET_OPTIONS, RemovableFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return context.getCheckpointDir()


class ScratchSpace:
    """A private directory for materializing DataFrames, to reuse them or truncate their lineage.

    Saved data survives executor loss and gives the optimizer accurate size statistics. The
    directory is deleted at the end of a `with` block, or otherwise on application exit. As with
    `Table`, `dense` enables `COMPACT_PARQUET_OPTIONS`.
    """

    def __init__(self, spark: SparkSession, dense: bool = False):
        self.spark = spark
        self._options = COMPACT_PARQUET_OPTIONS if dense else {}
        self._folder = RemovableFolder(spark, get_checkpoint_dir(spark), "starloom-")
        self._folder.remove_at_exit()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid4().hex}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and return a DataFrame backed by the written files."""
        path = self.new_path()
        rows.write.options(**self._options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def save_measured(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like `save`, but also return aggregate metrics collected in the same pass."""
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.save(rows.observe(observation, *metrics)), observation.get
