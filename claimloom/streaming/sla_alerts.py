"""Alerts for pending claims that breach their SLA."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.claims import has_status, null_as_false, sla_threshold
from claimloom.operators.changes import changes_to_states
from claimloom.policy import PENDING
from claimloom.session import cached
from claimloom.sources.tables import KeyedTable, Table
from claimloom.streaming.runtime import (
    append_once,
    is_new_batch,
    start_stream,
    upsert_once,
)

_ALERT_DETAIL_COLUMNS = ("payer_id", "claim_type", "claim_amount", "due_date")


def _deadlines(changes: DataFrame) -> DataFrame:
    """Return each claim's latest details and change date. Only pending claims have a due date."""
    is_pending = ~col("is_deleted") & has_status(PENDING)
    return (
        changes_to_states(changes)
        .withColumn(
            "due_date", when(is_pending, date_add("submission_date", sla_threshold()))
        )
        .groupBy("claim_id")
        .agg(
            max_by(struct(*_ALERT_DETAIL_COLUMNS), "last_change_id").alias("latest"),
            F.max(to_date("changed_at")).alias("changed_on"),
        )
        .select("claim_id", "latest.*", "changed_on")
    )


class SlaAlerts:
    """Opens an alert when a pending claim becomes overdue, and closes it once the claim is settled.

    Due dates are compared with an event-time clock: the latest change date across all claims. A
    breach is therefore detected even if the claim gets no further events, and replaying the log
    gives the same alerts. ``alerts`` has a row with ``is_open`` for each claim ever overdue.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.alerts = KeyedTable(spark, f"{location}/sla_alerts", ["claim_id"])
        self._deadlines = KeyedTable(spark, f"{location}/deadlines", ["claim_id"])
        self._timers = Table(spark, f"{location}/timers", partition_by="due_week")

    @property
    def clock(self) -> date | None:
        """The date up to which alerts have been raised; ``None`` before the first valid change."""
        iso_date = self.alerts.notes.get("clock")
        return date.fromisoformat(iso_date) if iso_date else None

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of changes."""
        return start_stream(
            _deadlines(changes), self.location, self._advance, every, "update"
        )

    def open_alerts(self) -> DataFrame:
        """Return the currently overdue claims with their ``days_overdue``."""
        days_overdue = datediff(lit(self.clock), "due_date").alias("days_overdue")
        return (
            self.alerts.read()
            .filter("is_open")
            .select("claim_id", *_ALERT_DETAIL_COLUMNS, days_overdue)
        )

    def _advance(self, changed_claims: DataFrame, batch_id: int) -> None:
        upsert_once(self._deadlines, changed_claims, batch_id)
        if not is_new_batch(self.alerts, batch_id):
            return
        changed_claims = self._deadlines.last_upsert()
        last_change_date = changed_claims.agg(F.max("changed_on")).first()[0]
        clock = max(filter(None, [self.clock, last_change_date]), default=None)

        due_week = trunc("due_date", "week").cast("string").alias("due_week")
        not_yet_due = changed_claims.filter(col("due_date") >= lit(clock))
        timers = not_yet_due.select("claim_id", "due_date", due_week).hint(
            "rebalance", "due_week"
        )
        append_once(self._timers, timers, batch_id)

        # Only claims that changed or became overdue in this batch need to be re-evaluated.
        affected_ids = changed_claims.select("claim_id")
        if self.clock and clock > self.clock:
            affected_ids = affected_ids.union(self._falling_due(self.clock, clock))
        with cached(affected_ids):
            alert_updates = self._news(affected_ids, clock)
            self.alerts.upsert(
                alert_updates, batch_id=batch_id, clock=clock and clock.isoformat()
            )

    def _falling_due(self, start: date, end: date) -> DataFrame:
        """Return claim ids with a timer in ``[start, end)``, reading only those week partitions."""
        first_week = start - timedelta(start.weekday())
        timers = self._timers.read(
            lambda week: first_week.isoformat() <= week < end.isoformat()
        )
        due_date = col("due_date")
        return timers.filter((due_date >= start) & (due_date < end)).select("claim_id")

    def _news(self, affected_ids: DataFrame, clock: date | None) -> DataFrame:
        """Return the alerts to open, update or close for the affected claims."""
        current_status = self._deadlines.find(affected_ids).select(
            "claim_id",
            *_ALERT_DETAIL_COLUMNS,
            null_as_false(col("due_date") < lit(clock)).alias("is_open"),
        )
        if not self.alerts.exists:
            return current_status.filter("is_open")
        was_open = col("is_open").alias("was_open")
        previous_status = self.alerts.find(affected_ids).select("claim_id", was_open)
        joined = current_status.join(previous_status, "claim_id", "left")
        return joined.filter(col("is_open") | col("was_open")).drop("was_open")
