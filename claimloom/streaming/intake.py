"""Streaming ingestion: claim validation, CSV deliveries, deduplication and defect counts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_date, isnotnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from claimloom.clock import today
from claimloom.functions.measures import row_count
from claimloom.operators import cleaning
from claimloom.operators.accounting import with_failed_step
from claimloom.operators.quality import daily_defects
from claimloom.schemas import BILL_KEY, RECEIPTS
from claimloom.session import cached, empty_dataframe
from claimloom.sources import deliveries
from claimloom.sources.tables import KeyedTable, Table
from claimloom.streaming.runtime import (
    append_once,
    file_stream_reader,
    start_stream,
    upsert_once,
)


class ClaimIntake:
    """Routes valid, enriched records to ``accepted`` and invalid raw records to ``quarantine``.

    Only row-level rules are applied: there is no amount imputation or deduplication. Without a
    fixed ``as_of``, each batch is validated against the date on which it is first processed.
    """

    def __init__(self, spark: SparkSession, location: str, as_of: date | None = None):
        self.location = location
        self.as_of = as_of
        self.accepted = Table(spark, f"{location}/accepted_claims")
        self.quarantine = Table(spark, f"{location}/quarantined_claims")

    def start(self, raw: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw records."""
        return start_stream(raw, self.location, self._route, every)

    def outcomes(self) -> DataFrame:
        """Return every ingested record with its ``outcome``: accepted, or the check it failed."""
        derived_columns = ("icd10_code", "icd10_flag", "processing_days", "sla_breach")
        accepted = self.accepted.read().select(
            "ingest_seq", lit("accepted").alias("outcome"), "claim_id", *derived_columns
        )
        rejected = self.quarantine.read().select(
            "ingest_seq", col("step").alias("outcome"), "claim_id"
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def _route(self, raw: DataFrame, batch_id: int) -> None:
        as_of = self.as_of or today()
        rejected = with_failed_step(raw, as_of).filter(isnotnull("step"))
        append_once(self.quarantine, rejected, batch_id, as_of=as_of.isoformat())
        # A batch retried after midnight must use the same as-of date for both tables.
        as_of = date.fromisoformat(self.quarantine.notes["as_of"])
        valid = cleaning.standardise_dates(cleaning.drop_null_ids(raw), as_of)
        enriched = cleaning.add_features(cleaning.flag_invalid_codes(valid), as_of)
        append_once(self.accepted, enriched, batch_id)


class DeliveryIntake:
    """Ingests each CSV file once: records to ``accepted``, malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.accepted = Table(spark, f"{location}/delivered_claims")
        self.quarantine = Table(spark, f"{location}/rejected_lines")

    def start(
        self, folder: str, every: str | None = None, line_ending: str | None = None
    ) -> StreamingQuery:
        """Start or resume watching a folder of deliveries."""
        lines = deliveries.scan_lines(
            file_stream_reader(self.spark), folder, line_ending
        )
        return start_stream(lines, self.location, self._route, every)

    def receipts(self) -> DataFrame:
        """Return an ingestion summary for each delivery processed so far."""
        if not self.quarantine.exists:
            return empty_dataframe(self.spark, RECEIPTS)
        return deliveries.receipts(self.accepted.read(), self.quarantine.read())

    def _route(self, lines: DataFrame, batch_id: int) -> None:
        # Cache to keep the input splits stable. After executor loss, a rescan could change them.
        with (
            cached(deliveries.parse_lines(lines)) as parsed_lines,
            cached(deliveries.number_lines(parsed_lines)) as numbered_lines,
        ):
            records = deliveries.accepted_records(numbered_lines).drop("ingest_seq")
            append_once(self.accepted, records, batch_id)
            append_once(
                self.quarantine, deliveries.rejected_lines(numbered_lines), batch_id
            )


class LatestBills:
    """Deduplicates into ``bills``, keeping each bill's latest record and its count of ``copies``.

    Without a fixed ``as_of``, a submission is future-dated if it is after its batch's date.
    """

    def __init__(self, spark: SparkSession, location: str, as_of: date | None = None):
        self.location = location
        self.as_of = as_of
        self.bills = KeyedTable(spark, f"{location}/latest_bills", BILL_KEY[::-1])

    def start(self, raw: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw records."""
        as_of = self.as_of or current_date()
        record = struct(
            "ingest_seq", "claim_id", "status", "decision_date", "approved_amount"
        )
        bills = (
            cleaning.standardise_dates(cleaning.drop_null_ids(raw), as_of)
            .groupBy(*self.bills.keys)
            .agg(
                max_by(record, "ingest_seq").alias("latest"),
                row_count().alias("copies"),
            )
            .select(
                "latest.ingest_seq",
                "latest.claim_id",
                *BILL_KEY,
                "latest.status",
                "latest.decision_date",
                "latest.approved_amount",
                "copies",
            )
        )
        return start_stream(
            bills, self.location, partial(upsert_once, self.bills), every, "update"
        )


class DailyQuality:
    """Maintains defect ``counts`` per source and sent date."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.counts = KeyedTable(
            spark, f"{location}/daily_quality", ["source_name", "sent_date"]
        )

    def start(self, raw: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw records."""
        write_batch = partial(upsert_once, self.counts)
        return start_stream(
            daily_defects(raw), self.location, write_batch, every, "update"
        )
