"""Helpers for running Arrow code in Spark tasks and materializing intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.files import RemovableFolder
from starloom.sources.scratch import ScratchSpace, get_checkpoint_dir

# The columns of one output batch, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]

# Keep batches small: intermediate arrays use tens of bytes of memory per byte of text.
TEXT_BYTES_PER_BATCH = 3 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to Arrow batches of a few megabytes of `text`, split on row boundaries."""
    return map_partition_batches(df, lambda batches: map(func, batches), schema)


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but `func` iterates over a partition's batches and can keep state."""
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            sub_batch for batch in batches for sub_batch in _split_batch(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    split_points = {0, batch.num_rows}
    if "text" in batch.schema.names:
        batch_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            // TEXT_BYTES_PER_BATCH
        )
        split_points.update((np.flatnonzero(np.diff(batch_ids)) + 1).tolist())
    for start, end in pairwise(sorted(split_points)):
        yield batch.slice(start, end - start)


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    if sc in _contexts_with_library or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    temp_dir = RemovableFolder(spark, get_checkpoint_dir(spark), "starloom-")
    temp_dir.remove_at_exit()
    temp_dir.publish(f"{temp_dir.name}.zip", zip_buffer.getvalue())
    sc.addPyFile(f"{temp_dir.path}/{temp_dir.name}.zip")
    _contexts_with_library.add(sc)


class Workspace(ScratchSpace):
    """Scratch tables for steps whose shuffles are about as large as the corpus.

    Once a step's output is written to the shared directory, Spark is told to delete its shuffle
    files. An operator's peak local disk usage is therefore that of its largest step, rather than
    the sum of all steps.
    """

    def save(self, df: DataFrame) -> DataFrame:
        path, conf = self.new_path(), self.spark.conf
        previous = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, True)
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous)
        return self.spark.read.schema(df.schema).parquet(path)


def persist_result(df: DataFrame) -> DataFrame:
    """Materialize a result until the application exits, so that it outlives its source tables."""
    return Workspace(df.sparkSession).save(df)
