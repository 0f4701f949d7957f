"""Replay historical data through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from claimloom.session import is_local, overridden

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def split_by_period(
    df: DataFrame, time_column: str, boundaries: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` at the start of each boundary date. Null event times go in the last split."""
    event_time = col(time_column)
    splits, remaining = [], df
    for boundary in boundaries:
        cutoff = lit(boundary.isoformat()).cast(df.schema[time_column].dataType)
        splits.append(remaining.filter(event_time < cutoff))
        remaining = df.filter((event_time >= cutoff) | event_time.isNull())
    return [*splits, remaining]


def replay(
    spark: SparkSession,
    input_writers: Iterable[Callable[[], None]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """After calling each input writer, run the query from its checkpoint until it catches up.

    State store partitions are never coalesced and each adds overhead to every batch, so in local
    mode the partition count is capped at the number of cores.
    """
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    for write_input in input_writers:
        write_input()
        with overridden(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()
