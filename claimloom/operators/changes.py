"""Change data capture (CDC) for the claims table: validate changes and derive claim state.

A claim's *state* is its values plus ``last_change_id`` and ``is_deleted``. Deleted claims are kept
as tombstones so that an older, late-arriving change cannot restore them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from claimloom.functions.claims import null_as_false, processing_days
from claimloom.operators.constraints import missing_required_reason
from claimloom.operators.latest import latest_per_key
from claimloom.schemas import CLAIM_VALUE_FIELDS

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def rejection_reason() -> Column:
    """Return the reason a change is invalid, or null if it is valid."""
    operation = col("operation")
    return (
        when(operation == DELETE, None)
        .when(operation.isin(INSERT, UPDATE), missing_required_reason("claims"))
        .otherwise("unknown operation")
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes with their rejection ``reason``."""
    rejected = changes.withColumn("reason", rejection_reason()).filter(
        isnotnull("reason")
    )
    return rejected.distinct()


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert valid changes to claim states, keeping ``changed_at``."""
    return changes.filter(rejection_reason().isNull()).select(
        "claim_id",
        *CLAIM_VALUE_FIELDS,
        col("change_id").alias("last_change_id"),
        (col("operation") == DELETE).alias("is_deleted"),
        "changed_at",
    )


def claims_to_states(claims: DataFrame) -> DataFrame:
    """Convert claims to initial states with no changes applied, keeping ``created_at``."""
    return claims.select(
        "claim_id",
        *CLAIM_VALUE_FIELDS,
        lit(None).cast("long").alias("last_change_id"),
        lit(False).alias("is_deleted"),
        "created_at",
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each claim, by change id rather than timestamp."""
    return latest_per_key(states, ["claim_id"], ["last_change_id"])


def transitions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming states newer than the stored ones, with the previous state as ``before``.

    Both inputs must have one row per claim. ``before`` is a struct and is null for new claims.
    """
    before = stored.select("claim_id", struct(*stored.columns).alias("before"))
    is_stale = null_as_false(col("last_change_id") <= col("before.last_change_id"))
    return incoming.join(before, "claim_id", "left").filter(~is_stale)


def effective_operation() -> Column:
    """Return a transition's net operation, or null if it deletes a nonexistent claim."""
    existed = null_as_false(~col("before.is_deleted"))
    exists = ~col("is_deleted")
    return when(existed & exists, UPDATE).when(exists, INSERT).when(existed, DELETE)


def resolve_created_at() -> Column:
    """Return the existing ``created_at`` for an update, otherwise ``changed_at``."""
    return when(effective_operation() == UPDATE, col("before.created_at")).otherwise(
        col("changed_at")
    )


def current_claims(states: DataFrame) -> DataFrame:
    """Return non-deleted claims with their turnaround time and last change id."""
    return states.filter(~col("is_deleted")).select(
        "claim_id",
        *CLAIM_VALUE_FIELDS,
        "created_at",
        processing_days().alias("processing_days"),
        "last_change_id",
    )
