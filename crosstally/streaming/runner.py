"""Run streaming queries with checkpoints stored in the warehouse."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crosstally.sources.tables import TableSpec
from crosstally.sources.warehouse import Warehouse

# Without a watermark the state outgrows the heap, so use RocksDB with changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRunner:
    """Starts streaming queries for a warehouse.

    With a trigger `interval` such as `"5 minutes"`, queries run until stopped. Without one, they
    process all available data and terminate, which suits scheduled runs.
    """

    def __init__(self, warehouse: Warehouse, interval: str | None = None):
        self.warehouse = warehouse
        self.interval = interval

    def maintain(
        self,
        df: DataFrame,
        spec: TableSpec,
        process_batch: Callable[[DataFrame], None],
        mode: str,
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. The last one may be replayed after a crash."""
        writer = df.writeStream.outputMode(mode).foreachBatch(
            lambda batch, _: process_batch(batch)
        )
        return self._start(writer, spec)

    def _start(self, writer: DataStreamWriter, spec: TableSpec) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.warehouse.checkpoint_folder(spec.name)
        )
        with _with_default_config(self.warehouse.spark, STATE_STORE_CONFIG):
            return writer.trigger(**trigger).start()


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _with_default_config(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
