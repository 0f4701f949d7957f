"""Detect duplicate claim records and entities with conflicting attributes in the feed.

Groups are aggregated and the results joined back, so even a heavily skewed bill key is never
collected into a single task and no record pairs are generated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from claimloom.functions.measures import alias_columns, row_count
from claimloom.operators.cleaning import correct_records, drop_null_ids
from claimloom.operators.components import connected_components, relabel
from claimloom.operators.joins import lookup
from claimloom.schemas import BILL_KEY
from claimloom.session import checkpoint, materialise

# For each entity, the feed columns that hold its id, name, kind and state.
_ENTITY_COLUMNS = {
    "provider": (
        "provider_id",
        "provider_name",
        "provider_specialty",
        "provider_state",
    ),
    "payer": ("payer_id", "payer_name", "payer_type", None),
}


def _filter_duplicate_groups(
    records: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return records with duplicate keys, adding ``group_size`` and the given aggregates."""
    groups = records.groupBy(*keys).agg(
        *alias_columns(group_size=row_count(), **aggregates)
    )
    # Duplicate groups are rare. Materialising them gives Spark accurate size statistics, so it can
    # broadcast them and avoid a second shuffle of the records.
    duplicate_groups = materialise(
        groups.filter(col("group_size") > 1), "repeated-groups"
    )
    return lookup(
        records,
        duplicate_groups,
        keys,
        spread_by="ingest_seq",
        how="inner",
        nulls_match=True,
    )


def duplicate_claims(raw: DataFrame, as_of: date) -> DataFrame:
    """Return each record removed by deduplication, with the ids of the retained record.

    Matching claim ids suggest a resubmission; different ids suggest double billing.
    """
    duplicates = _filter_duplicate_groups(
        correct_records(raw, as_of),
        BILL_KEY[::-1],
        kept_ingest_seq=F.max("ingest_seq"),
        kept_claim_id=max_by("claim_id", "ingest_seq"),
    )
    return duplicates.filter(col("ingest_seq") != col("kept_ingest_seq")).select(
        "ingest_seq",
        "claim_id",
        "claim_amount",
        "kept_ingest_seq",
        "kept_claim_id",
        (col("claim_id") == col("kept_claim_id")).alias("same_claim_id"),
        "group_size",
    )


def _build_match_keys(raw: DataFrame) -> DataFrame:
    """Emit up to two match key rows per record: one for its claim id and one for its bill key.

    Both use the bill key columns, because flat columns sort several times faster than structs.
    """
    by_id = col("by_id")
    is_complete = least(*map(isnotnull, BILL_KEY))
    claim_id_key = dict.fromkeys(BILL_KEY) | {"patient_id": col("claim_id")}
    return (
        drop_null_ids(raw)
        .select(
            "ingest_seq",
            "claim_id",
            *BILL_KEY,
            explode(lit([True, False])).alias("by_id"),
        )
        .filter(when(by_id, col("claim_id") != "").otherwise(is_complete))
        .withColumns(
            {
                c: when(by_id, value).otherwise(col(c))
                for c, value in claim_id_key.items()
            }
        )
    )


def _build_record_edges(raw: DataFrame) -> DataFrame:
    """Link each matched record to the earliest with its claim id (``a``) and bill key (``b``)."""
    first_seq, by_id = col("first"), col("by_id")
    return (
        _filter_duplicate_groups(
            _build_match_keys(raw), [*BILL_KEY, "by_id"], first=F.min("ingest_seq")
        )
        .groupBy("ingest_seq", "claim_id")
        .agg(
            *alias_columns(
                a=F.min(when(by_id, first_seq)), b=F.min(when(~by_id, first_seq))
            )
        )
    )


def duplicate_clusters(raw: DataFrame) -> DataFrame:
    """Cluster records of the same bill across resubmissions, new claim ids and corrected amounts.

    Records match on a non-empty claim id or a fully populated raw bill key, and each cluster is a
    connected component of those matches. Duplicate groups are the nodes, and only records that
    belong to two groups form edges, so the graph is much smaller than the feed.
    """
    linked = materialise(_build_record_edges(raw), "linked-records")
    labels = connected_components(linked.select("a", "b"))
    linked = linked.select(
        "ingest_seq", "claim_id", coalesce("a", "b").alias("cluster")
    )
    members = materialise(
        relabel(linked, "cluster", labels, "ingest_seq"), "cluster-members"
    )
    clusters = members.groupBy("cluster").agg(
        *alias_columns(
            cluster_id=F.min("ingest_seq"),
            latest=F.max("ingest_seq"),
            cluster_size=row_count(),
            distinct_claim_ids=count_distinct("claim_id"),
        )
    )
    return lookup(members, clusters, ["cluster"], spread_by="ingest_seq").select(
        "ingest_seq",
        "claim_id",
        "cluster_id",
        "cluster_size",
        "distinct_claim_ids",
        (col("ingest_seq") == col("latest")).alias("is_latest"),
    )


def attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Return every variant of the providers and payers with conflicting attributes in the feed."""
    fields = ("entity_id", "entity_name", "entity_kind", "state")
    entity_structs = [
        struct(
            lit(entity).alias("entity"),
            *(
                (col(c) if c else lit(None)).alias(name)
                for name, c in zip(fields, columns)
            ),
        )
        for entity, columns in _ENTITY_COLUMNS.items()
    ]
    variants = checkpoint(
        raw.select("ingest_seq", inline(array(*entity_structs)))
        .filter(isnotnull("entity_id"))
        .groupBy("entity", *fields)
        .agg(*alias_columns(row_count=row_count(), last_ingest_seq=F.max("ingest_seq")))
    )
    entity_key = ["entity", "entity_id"]
    conflicts = (
        variants.groupBy(*entity_key)
        .agg(*alias_columns(variants=row_count(), latest=F.max("last_ingest_seq")))
        .filter(col("variants") > 1)
    )
    return lookup(
        variants, conflicts, entity_key, spread_by="last_ingest_seq", how="inner"
    ).select(
        *variants.columns, (col("last_ingest_seq") == col("latest")).alias("is_latest")
    )
