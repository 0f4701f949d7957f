"""Queries that replay the input tables through the streaming jobs.

Each input is replayed in full, in two batches. The job stops after the first batch and resumes from
its checkpoint for the second. The query then returns the job's persisted output.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.queries.snapshot import AS_OF
from claimloom.session import concurrently, new_scratch_path
from claimloom.sources.deliveries import write_deliveries
from claimloom.sources.inputs import read_input
from claimloom.streaming.intake import (
    ClaimIntake,
    DailyQuality,
    DeliveryIntake,
    LatestBills,
)
from claimloom.streaming.payer_kpis import PayerKpis
from claimloom.streaming.replay import split_by_period, replay
from claimloom.streaming.runtime import read_inbox
from claimloom.streaming.sla_alerts import SlaAlerts
from claimloom.streaming.tickets import EarlyTickets

# Maps each table to its timestamp column and the start date of its second batch.
_SECOND_INSTALMENT = {
    "raw_claims": ("sent_at", AS_OF - timedelta(days=365)),
    "claims": ("created_at", AS_OF - timedelta(days=365)),
    "claim_errors": ("detected_at", AS_OF - timedelta(days=365)),
    "claim_changes": ("changed_at", AS_OF + timedelta(days=30)),
}


def _build_batch_writers(
    spark: SparkSession, data_dir: str, table: str, inbox: str
) -> list[Callable]:
    timestamp_col, split_date = _SECOND_INSTALMENT[table]
    batches = split_by_period(
        read_input(spark, data_dir, table), timestamp_col, [split_date]
    )
    return [
        partial(batch_df.write.parquet, inbox, mode="append") for batch_df in batches
    ]


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    inbox = new_scratch_path(spark, "inbox")
    writers = _build_batch_writers(spark, data_dir, table, inbox)
    replay(spark, writers, lambda: start(read_inbox(spark, inbox, table)))


def stream_ingest_claims(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each record's ingestion outcome: accepted, or the reason it was quarantined."""
    job = ClaimIntake(spark, new_scratch_path(spark, "claim-intake"), as_of)
    _replay_table(spark, data_dir, "raw_claims", job.start)
    return job.outcomes()


def stream_deduplicate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Deduplicate the raw claims stream and return the latest record for each bill."""
    job = LatestBills(spark, new_scratch_path(spark, "latest-bills"), as_of)
    _replay_table(spark, data_dir, "raw_claims", job.start)
    return job.bills.read()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw claims stream by source and day."""
    job = DailyQuality(spark, new_scratch_path(spark, "daily-quality"))
    _replay_table(spark, data_dir, "raw_claims", job.start)
    return job.counts.read()


def stream_payer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's KPIs after applying the change log."""
    job = PayerKpis(
        read_input(spark, data_dir, "claims"), new_scratch_path(spark, "payer-kpis")
    )
    _replay_table(spark, data_dir, "claim_changes", job.start)
    return job.kpis()


def stream_sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending claims that are overdue at the end of the change log."""
    job = SlaAlerts(spark, new_scratch_path(spark, "sla-alerts"))
    _replay_table(spark, data_dir, "claim_changes", job.start)
    return job.open_alerts()


def stream_claim_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the claim and error streams to find tickets raised soon after claim creation."""
    providers = read_input(spark, data_dir, "providers")
    job = EarlyTickets(providers, new_scratch_path(spark, "early-tickets"))
    inboxes = {
        table: new_scratch_path(spark, "inbox") for table in ("claims", "claim_errors")
    }
    writer_pairs = zip(
        *(
            _build_batch_writers(spark, data_dir, table, inbox)
            for table, inbox in inboxes.items()
        )
    )
    replay(
        spark,
        [partial(concurrently, spark, pair) for pair in writer_pairs],
        lambda: job.start(
            *(read_inbox(spark, inbox, table) for table, inbox in inboxes.items())
        ),
    )
    return job.matches.read().drop("batch_id")


def stream_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV deliveries as a stream and return a load summary for each file."""
    job = DeliveryIntake(spark, new_scratch_path(spark, "delivery-intake"))
    lines = read_input(spark, data_dir, "claim_file_lines")
    inbox = new_scratch_path(spark, "inbox")
    # The archive has no arrival timestamps, so assign files to batches by hashing their names.
    in_first_batch = F.hash("file_name") < 0
    writers = [
        partial(write_deliveries, lines.filter(condition), inbox)
        for condition in (in_first_batch, ~in_first_batch)
    ]
    replay(spark, writers, partial(job.start, inbox, line_ending="\n"))
    return job.receipts()
