"""Payer KPIs maintained incrementally from the change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.claims import has_status, processing_days
from claimloom.functions.exact import ratio
from claimloom.functions.measures import alias_columns
from claimloom.operators import changes as change_log
from claimloom.policy import APPROVED, DENIED, PENDING
from claimloom.schemas import LONG, MONEY_TOTAL
from claimloom.session import cached
from claimloom.sources.tables import KeyedTable, Table
from claimloom.streaming.runtime import is_new_batch, start_stream

# The claim state columns needed to compute the KPIs.
_STATE_COLUMNS = (
    "claim_id",
    "last_change_id",
    "is_deleted",
    "payer_id",
    "status",
    "submission_date",
    "decision_date",
    "claim_amount",
    "approved_amount",
)

_COUNT_COLUMNS = ("total_claims", "approved", "denied", "pending")
_MONEY_COLUMNS = ("total_billed", "total_approved")
_SUM_TYPES = dict.fromkeys(
    [*_COUNT_COLUMNS, "days", "decisions"], LONG
) | dict.fromkeys(_MONEY_COLUMNS, MONEY_TOTAL)


def _kpi_deltas(states: DataFrame, sign: int = 1) -> DataFrame:
    """Return each non-deleted claim's contribution to its payer's totals; ``sign=-1`` retracts."""
    metrics: dict[str, Column] = {
        "total_claims": lit(1),
        "approved": has_status(APPROVED).cast("int"),
        "denied": has_status(DENIED).cast("int"),
        "pending": has_status(PENDING).cast("int"),
        "days": processing_days(),
        "decisions": isnotnull("decision_date").cast("int"),
        "total_billed": col("claim_amount"),
        "total_approved": col("approved_amount"),
    }
    deltas = {name: metric * sign for name, metric in metrics.items()}
    return states.filter(~col("is_deleted")).select(
        "payer_id", *alias_columns(**deltas)
    )


class PayerKpis:
    """Maintains each payer's claim counts, amounts and turnaround time as claims change.

    ``claims`` is the snapshot before the first change. The first batch aggregates it and copies it
    into a state table partitioned by id. Each change then retracts the claim's previous
    contribution and adds its new one, and a batch reads only the partitions containing its claims.
    """

    def __init__(self, claims: DataFrame, location: str):
        self.location = location
        self._initial = change_log.claims_to_states(claims).select(*_STATE_COLUMNS)
        self._states = KeyedTable(
            claims.sparkSession, f"{location}/claim_states", ["claim_id"]
        )
        self._sums = Table(claims.sparkSession, f"{location}/payer_sums")

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of changes."""
        states = change_log.changes_to_states(changes).select(*_STATE_COLUMNS)
        return start_stream(states, self.location, self._apply, every)

    def kpis(self) -> DataFrame:
        """Return the current KPIs for each payer that has claims."""
        totals = (
            self._sums.read()
            if self._sums.exists
            else _sum_by_payer(_kpi_deltas(self._initial))
        )
        avg_tat_days = ratio(col("days"), col("decisions"), 1)
        return totals.select(
            "payer_id",
            *_COUNT_COLUMNS,
            *_MONEY_COLUMNS,
            avg_tat_days.alias("avg_tat_days"),
        )

    def _apply(self, states: DataFrame, batch_id: int) -> None:
        if is_new_batch(self._states, batch_id):
            self._record_moves(states, batch_id)
        if is_new_batch(self._sums, batch_id):
            transitions = self._states.last_upsert()
            previous_totals = (
                self._sums.read() if self._sums.exists else _kpi_deltas(self._initial)
            )
            retractions = _kpi_deltas(transitions.select("before.*"), sign=-1)
            contributions = previous_totals.unionByName(retractions).unionByName(
                _kpi_deltas(transitions)
            )
            self._sums.replace(_sum_by_payer(contributions), batch_id=batch_id)

    def _record_moves(self, states: DataFrame, batch_id: int) -> None:
        if not self._states.exists:
            self._states.replace(self._initial)
        with cached(change_log.latest_states(states)) as incoming_states:
            previous_states = self._states.find(incoming_states).select(*_STATE_COLUMNS)
            self._states.upsert(
                change_log.transitions(previous_states, incoming_states),
                batch_id=batch_id,
            )


def _sum_by_payer(contributions: DataFrame) -> DataFrame:
    sums = (
        zeroifnull(F.sum(name)).cast(data_type).alias(name)
        for name, data_type in _SUM_TYPES.items()
    )
    return contributions.groupBy("payer_id").agg(*sums).filter(col("total_claims") > 0)
