"""Streaming join of error tickets to newly created claims.

Spark's stream-stream join would need unbounded state, since late claims and tickets must not be
dropped, and it cannot handle skew from a claim with very many tickets. Instead, both streams are
appended to narrow tables partitioned by claim id, and each micro-batch joins the new rows on one
side with only the partitions of the other side that contain their claim ids.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.claims import seconds_between
from claimloom.operators.joins import lookup
from claimloom.session import cached, concurrently
from claimloom.sources.tables import IdRangeTable, Table
from claimloom.streaming.runtime import (
    append_once,
    is_new_batch,
    read_last_batch,
    start_stream,
)

# A ticket counts as early if it is detected within this interval after its claim is created.
EARLY_TICKET_WINDOW = timedelta(days=30)

_CLAIM_COLUMNS = ("claim_id", "claim_amount", "provider_id", "created_at")
_TICKET_COLUMNS = (
    "error_id",
    "claim_id",
    "error_type",
    "error_severity",
    "detected_at",
)


def _join_early_tickets(tickets: DataFrame, claims: DataFrame) -> DataFrame:
    created_at = col("created_at")
    joined = lookup(tickets, claims, ["claim_id"], spread_by="error_id", how="inner")
    return joined.filter(
        col("detected_at").between(created_at, created_at + EARLY_TICKET_WINDOW)
    )


class EarlyTickets:
    """Appends each early ticket to ``matches``, with its claim and the provider to notify."""

    def __init__(self, providers: DataFrame, location: str):
        self.spark = providers.sparkSession
        self.location = location
        self.matches = Table(self.spark, f"{location}/early_tickets")
        self._claims = IdRangeTable(self.spark, f"{location}/seen_claims", "claim_id")
        self._tickets = IdRangeTable(self.spark, f"{location}/seen_tickets", "claim_id")
        self._names = providers.select("provider_id", "provider_name")

    def start(
        self, claims: DataFrame, tickets: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over the claim and ticket streams."""
        claims = claims.select(*_CLAIM_COLUMNS)
        tickets = tickets.select(*_TICKET_COLUMNS)
        events = claims.unionByName(tickets, allowMissingColumns=True)
        return start_stream(
            events.filter(isnotnull("claim_id")), self.location, self._match, every
        )

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        writes = {
            self._claims: batch.filter(isnotnull("created_at")).select(*_CLAIM_COLUMNS),
            self._tickets: batch.filter(isnotnull("detected_at")).select(
                *_TICKET_COLUMNS
            ),
        }
        concurrently(
            self.spark,
            [partial(append_once, *write, batch_id) for write in writes.items()],
        )
        if is_new_batch(self.matches, batch_id):
            with cached(self._new_matches(batch_id)) as matches:
                append_once(self.matches, self._addressed(matches), batch_id)

    def _new_matches(self, batch_id: int) -> DataFrame:
        new_claims = read_last_batch(self._claims)
        new_tickets = read_last_batch(self._tickets)
        claims = self._claims.near(new_tickets).drop("batch_id")
        prior_tickets = self._tickets.near(new_claims).filter(
            col("batch_id") < batch_id
        )
        return _join_early_tickets(new_tickets, claims).unionByName(
            _join_early_tickets(prior_tickets.drop("batch_id"), new_claims)
        )

    def _addressed(self, matches: DataFrame) -> DataFrame:
        microseconds = (seconds_between("created_at", "detected_at") * 10**6).cast(
            "long"
        )
        return lookup(
            matches, self._names, ["provider_id"], spread_by="error_id"
        ).select(
            "error_id",
            "claim_id",
            "error_type",
            "error_severity",
            "claim_amount",
            "provider_id",
            "provider_name",
            (microseconds / (3600 * 10**6)).alias("hours_to_detect"),
        )
