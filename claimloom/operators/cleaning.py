"""Clean, deduplicate and enrich raw claim records.

Strings are never trimmed or case-folded, and a comparison with null never drops a row.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    try_to_date,
    when,
)

from claimloom import policy
from claimloom.functions import claims as claim
from claimloom.functions.parsing import iso_date
from claimloom.operators.joins import lookup_small
from claimloom.operators.latest import latest_per_key
from claimloom.operators.medians import (
    build_amount_sketches,
    compute_exact_medians,
    estimate_medians,
)
from claimloom.operators.repeats import split_duplicate_candidates
from claimloom.schemas import BILL_KEY, DATE_COLUMNS, RECORD_FIELDS

_SPECIALTY = "provider_specialty"


def drop_null_ids(records: DataFrame) -> DataFrame:
    """Drop records with a null claim id or patient id. Empty strings count as valid ids."""
    return records.filter(~claim.has_missing_ids())


def _expand_for_rollup(df: DataFrame) -> DataFrame:
    """Emit each row for its specialty, if any, and for the overall group (null specialty)."""
    is_overall = col("overall")
    return (
        df.select("*", explode(lit([False, True])).alias("overall"))
        .filter(is_overall | isnotnull(_SPECIALTY))
        .withColumn(_SPECIALTY, when(~is_overall, col(_SPECIALTY)))
    )


def specialty_medians(records: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute per-specialty medians for imputation. The null specialty holds the overall median."""
    if approximate:
        sketches = build_amount_sketches(records, _SPECIALTY, "claim_amount")
        return estimate_medians(_expand_for_rollup(sketches), _SPECIALTY)
    expanded = _expand_for_rollup(records)
    return compute_exact_medians(
        expanded, _SPECIALTY, "claim_amount", "ingest_seq", only_incomplete=True
    )


def _with_median(records: DataFrame, medians: DataFrame) -> DataFrame:
    return lookup_small(
        records, medians, [_SPECIALTY], spread_by="ingest_seq", nulls_match=True
    )


def impute_amounts(records: DataFrame, approximate: bool = False) -> DataFrame:
    """Impute null amounts with the specialty's median. The medians are computed eagerly.

    Records without a specialty use the overall median. If all amounts in a specialty are null,
    they remain null.
    """
    medians = specialty_medians(records, approximate).select(_SPECIALTY, "median")
    imputed_amount = coalesce("claim_amount", "median")
    return (
        _with_median(records, medians)
        .withColumn("claim_amount", imputed_amount)
        .drop("median")
    )


def approximate_imputations(records: DataFrame) -> DataFrame:
    """Return the approximate median and its sample size for each record with a null amount."""
    missing = records.filter(isnull("claim_amount"))
    return _with_median(missing, specialty_medians(records, approximate=True)).select(
        "ingest_seq", _SPECIALTY, "basis_rows", col("median").alias("imputed_amount")
    )


def fill_denial_reason(records: DataFrame) -> DataFrame:
    """Fill null denial reasons with the default, regardless of claim status."""
    return records.fillna({"denial_reason": policy.NO_DENIAL_REASON})


def clean_missing_values(records: DataFrame, approximate: bool = False) -> DataFrame:
    """Drop records with null ids, then fill missing amounts and denial reasons."""
    return fill_denial_reason(impute_amounts(drop_null_ids(records), approximate))


def coerce_dates(records: DataFrame, pattern: str | None = None) -> DataFrame:
    """Convert any claim date columns present to the date type. Invalid date strings become null.

    Strings must be ``YYYY-MM-DD`` by default. For a feed with another format, call this first
    with a Spark ``pattern`` such as ``MM/dd/yyyy``.
    """
    parse = partial(try_to_date, format=pattern) if pattern else iso_date
    return records.withColumns(
        {
            name: parse(col(name)) if data_type == "string" else col(name).cast("date")
            for name, data_type in records.dtypes
            if name in DATE_COLUMNS
        }
    )


def drop_future_submissions(records: DataFrame, as_of: date | Column) -> DataFrame:
    """Drop records submitted after ``as_of``."""
    return records.filter(~claim.submitted_after(as_of))


def drop_invalid_date_sequence(records: DataFrame) -> DataFrame:
    """Drop records submitted before their service date."""
    return records.filter(~claim.submitted_before_service())


def standardise_dates(records: DataFrame, as_of: date | Column) -> DataFrame:
    """Parse dates and drop future or pre-service submissions. The decision date is not checked."""
    dtypes = dict(records.dtypes)
    if not dtypes["service_date"] == dtypes["submission_date"] == "string":
        records = coerce_dates(records)
    return coerce_dates(
        drop_invalid_date_sequence(drop_future_submissions(records, as_of))
    )


def flag_invalid_codes(records: DataFrame) -> DataFrame:
    """Replace malformed diagnosis codes with the placeholder and mark them in ``icd10_flag``."""
    is_invalid = claim.has_invalid_code()
    return records.withColumns(
        {
            "icd10_code": when(is_invalid, policy.PLACEHOLDER_CODE).otherwise(
                col("icd10_code")
            ),
            "icd10_flag": is_invalid.cast("int"),
        }
    )


def add_features(
    records: DataFrame, as_of: date, sla_days: Mapping[str, int] = policy.SLA_DAYS
) -> DataFrame:
    """Add the ten derived columns. Date columns must already be parsed."""
    threshold = claim.sla_threshold(sla_days)
    return records.withColumns(
        {
            "processing_days": claim.processing_days(),
            "submission_lag_days": claim.submission_lag_days(),
            "sla_threshold": threshold,
            "sla_breach": claim.sla_breach(threshold),
            "payment_gap": claim.payment_gap(),
            "payment_gap_pct": when(col("claim_amount") > 0, claim.payment_gap_pct()),
            "claim_risk_tier": claim.claim_risk_tier(),
            "year_month": claim.year_month(),
            "pending_age_bucket": claim.pending_age_bucket(as_of),
            "dedup_hash": claim.dedup_hash(),
        }
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Keep the most recently ingested record for each bill key.

    Key columns are compared directly, because their hash can collide when ids contain ``|``.
    The amount comes first, as it sorts much faster than ids with a long common prefix.
    """
    return latest_per_key(records, BILL_KEY[::-1], ["ingest_seq"])


def correct_records(
    raw: DataFrame, as_of: date, approximate: bool = False
) -> DataFrame:
    """Return corrected records that pass the id and date checks, without deduplicating.

    Medians are computed first, so they include records that the date checks later drop.
    """
    imputed = clean_missing_values(
        raw.select("ingest_seq", *RECORD_FIELDS), approximate
    )
    return flag_invalid_codes(standardise_dates(imputed, as_of))


def clean_claims(
    raw: DataFrame,
    as_of: date,
    sla_days: Mapping[str, int] = policy.SLA_DAYS,
    *,
    approximate: bool = False,
    gather_months: bool = False,
    move_only_repeats: bool = False,
) -> DataFrame:
    """Build the clean table, with one corrected and enriched row per bill.

    Claim rows are shuffled once for deduplication. ``gather_months`` adds a rebalance by month to
    avoid small files in a month-partitioned table; Spark splits large months across tasks. Derived
    columns are added last to keep them out of both shuffles.

    With ``move_only_repeats``, bills without duplicates bypass both shuffles. This costs two extra
    scans of the feed and is worthwhile when all columns are written.
    """
    records = correct_records(raw, as_of, approximate)
    if move_only_repeats:
        unique_records, records = split_duplicate_candidates(
            records, BILL_KEY, "ingest_seq"
        )
    bills = deduplicate(records)
    if gather_months:
        bills = bills.withColumn("month", claim.service_month()).hint(
            "rebalance", "month"
        )
    bills = bills.drop("month")
    return add_features(
        unique_records.unionByName(bills) if move_only_repeats else bills,
        as_of,
        sla_days,
    )
