"""Helpers for reading file streams and running streaming queries with exactly-once writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from claimloom.schemas import INPUT_TABLES
from claimloom.session import overridden, scratch_scope
from claimloom.sources import files
from claimloom.sources.tables import KeyedTable, Table

# Maximum input size per micro-batch, which also limits the work lost in a crash.
MAX_BATCH_BYTES = 256 << 30

# By default Spark ignores files over a week older than the newest, such as a restored delivery.
_MAX_FILE_AGE = "36500d"

# State store defaults, applied unless already set in the session config.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys for a progress metric would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that accepts files of any age and processes a backlog in bounded batches."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=_MAX_FILE_AGE
    )


def read_inbox(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of ``table``."""
    return file_stream_reader(spark).schema(INPUT_TABLES[table]).parquet(folder)


def is_new_batch(table: Table | KeyedTable, batch_id: int) -> bool:
    """Return whether this batch has yet to be committed to ``table``.

    Spark retries interrupted batches. Each write commits its ``batch_id`` atomically with the
    data, so a retry can skip the tables that already contain the batch.
    """
    return table.notes.get("batch_id", -1) < batch_id


def append_once(table: Table, rows: DataFrame, batch_id: int, **notes: str) -> None:
    """Append a batch, tagged with its ``batch_id``, unless it is already committed."""
    if is_new_batch(table, batch_id):
        tagged_rows = rows.withColumn("batch_id", lit(batch_id).cast("long"))
        table.append(tagged_rows, batch_id=batch_id, **notes)


def read_last_batch(table: Table) -> DataFrame:
    """Return the rows of the most recently appended batch."""
    return (
        table.last_load()
        .filter(col("batch_id") == table.notes["batch_id"])
        .drop("batch_id")
    )


def upsert_once(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert a batch from a stateful stream unless it is already committed."""
    if is_new_batch(table, batch_id):
        table.upsert(rows, batch_id=batch_id)
    else:
        # Spark commits streaming state only when the batch output is consumed.
        rows.write.format("noop").mode("append").save()


def start_stream(
    stream: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``trigger_interval``, such as ``"1 minute"``.

    Without an interval, the query processes all available data and stops.

    ``location`` must be exclusive to this job. The job fails to start if it has data but no
    checkpoint, because batch ids would restart at zero and be skipped as already committed.
    """
    spark = stream.sparkSession
    existing_names = files.list_names(spark, location)
    if existing_names and "checkpoint" not in existing_names:
        raise FileNotFoundError(
            f"{location} is not empty but has no checkpoint to resume from."
        )

    def write_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
    }
    with overridden(spark, settings):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{location}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(write_batch_with_cleanup)
            .start()
        )
