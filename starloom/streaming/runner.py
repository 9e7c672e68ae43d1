"""Stream files from a landing directory and commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.model.source import SOURCE_TABLES
from starloom.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class Feed:
    """Streams Parquet files that land under `<inbox>/<table>/` into a warehouse.

    Attributes:
        files_per_batch: maximum number of files read per table in each micro-batch.
        interval: processing-time trigger interval, such as "1 minute". If unset, a query processes
            the available files and stops, resuming from its checkpoint on the next start.
        state_partitions: number of state store partitions, fixed when a query first starts.
            Defaults to one per core, or to the shuffle partition count under dynamic allocation.
    """

    inbox: str
    warehouse: Warehouse
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, table: str, spark: SparkSession | None = None) -> DataFrame:
        reader = (spark or self.warehouse.spark).readStream.schema(
            SOURCE_TABLES[table].schema
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.inbox}/{table}")

    def stateful_session(self) -> SparkSession:
        """Return a copy of the session tuned for stateful streams, to pass to `read`.

        Spark checkpoints every state partition in every batch and never coalesces small ones.
        """
        spark = self.warehouse.spark
        session = spark.newSession()
        for key, value in spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        uses_dynamic_allocation = (
            spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
        )
        num_cores = (
            None if uses_dynamic_allocation else spark.sparkContext.defaultParallelism
        )
        if num_partitions := self.state_partitions or num_cores:
            session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        # None of these queries emits output when only the watermark advances.
        session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
        return session

    def start(
        self,
        name: str,
        stream: DataFrame,
        load: Callable[[Transaction, DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that runs `load` on each micro-batch and checkpoints in the warehouse."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            commit_batch(self.warehouse, name, load, batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def commit_batch(
    warehouse: Warehouse,
    name: str,
    load: Callable[[Transaction, DataFrame], object],
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Commit a micro-batch's changes atomically with its batch ID, making replays idempotent."""
    mark_name = f"stream.{name}"
    with warehouse.transaction() as transaction:
        if batch_id > transaction.mark(mark_name, -1):
            load(transaction, batch)
            transaction.set_mark(mark_name, batch_id)
        else:
            # Force evaluation: stateful operators only save their state when the batch is computed.
            batch.write.format("noop").mode("append").save()
