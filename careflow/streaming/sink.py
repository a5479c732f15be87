"""An idempotent sink for updated aggregates, and the reader of their latest versions.

Each micro-batch is written to its own `epoch=<id>` folder with overwrite, so a batch replayed
after a restart replaces its own output instead of adding rows.  The current state of every
key is the version from the highest epoch, found with a combinable `max_by` aggregate.

Finished batches are folded into snapshots from time to time, so a read touches one snapshot and the
batches since. Folded batches and earlier snapshots are no longer read; whoever owns the storage may remove them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careflow.sources.layers import exists, read_layer, write_layer


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function writing each batch to `path/epoch=<id>`, replacing a replay."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")
    return write


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}-snapshots"


def _folded_until(spark: SparkSession, path: str) -> int:
    """The last epoch in a finished snapshot, or -1."""
    finished = f"{_snapshots(path)}/finished"
    return read_layer(spark, finished).agg(F.max("epoch")).first()[0] if exists(spark, finished) else -1


def _latest(spark: SparkSession, path: str, keys: Sequence[str], until: int | None = None) -> DataFrame:
    """The latest version of every key with its epoch, from one snapshot and the batches since (up to `until`)."""
    folded = _folded_until(spark, path)
    rows = spark.read.parquet(path).where(F.col("epoch") > folded)
    if until is not None:
        rows = rows.where(F.col("epoch") <= until)
    if folded >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{_snapshots(path)}/until={folded}"))
    values = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, "epoch").alias("_v")).select(*keys, "_v.*")


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """The row of the highest epoch for every key; `columns` fixes the output order."""
    return _latest(spark, path, keys).select(*columns)


def fold_batches(spark: SparkSession, path: str, keys: Sequence[str], at_least: int = 16) -> int:
    """Fold the finished batches into a new snapshot if there are `at_least` so many; the last epoch folded so far.

    The latest batch is left out, as a restart may write it again. A snapshot counts only once it is complete and
    its number is noted, so after a stop in between readers go on with the one before. Run one fold at a time.
    """
    before = _folded_until(spark, path)
    last = (spark.read.parquet(path).agg(F.max("epoch")).first()[0] or 0) - 1
    if last - before < at_least:
        return before
    write_layer(_latest(spark, path, keys, last), f"{_snapshots(path)}/until={last}")
    spark.range(1).select(F.lit(last).alias("epoch")).write.mode("append").parquet(f"{_snapshots(path)}/finished")
    return last


STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def start_stream(stream: DataFrame, sink_path: str, checkpoint_path: str,
                 output_mode: str = "update", name: str | None = None,
                 state_store: str | None = "rocksdb",
                 processing_time: str | None = None) -> StreamingQuery:
    """Start writing `stream` into the epoch sink; returns the running query.

    With `processing_time` (such as "1 minute") the query keeps running and picks up new files on
    each trigger; without it, it processes everything available now and stops.  `state_store`
    picks the state store of a new query: RocksDB keeps large aggregation state on local disk
    rather than on the heap.  The session setting is restored once the query has started, as
    the query keeps its own copy of the settings.
    """
    spark = stream.sparkSession
    writer = (stream.writeStream.outputMode(output_mode)
              .foreachBatch(epoch_writer(sink_path))
              .option("checkpointLocation", checkpoint_path))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    previous = spark.conf.get(STATE_STORE_CONF, None)
    if state_store is not None:
        spark.conf.set(STATE_STORE_CONF, STATE_STORES[state_store])
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, previous)


def run_to_completion(stream: DataFrame, sink_path: str, checkpoint_path: str,
                      output_mode: str = "update", name: str | None = None,
                      state_store: str | None = "rocksdb") -> None:
    """Process everything available now, keeping progress and state in `checkpoint_path`.

    A rerun with the same checkpoint resumes after the last committed batch.
    """
    query = start_stream(stream, sink_path, checkpoint_path, output_mode, name, state_store)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
