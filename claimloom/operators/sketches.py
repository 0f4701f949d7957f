"""Sketch-based approximate claim aggregates, for cases where exact ones would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
)

from claimloom.functions import claims as claim
from claimloom.functions.measures import alias_columns, row_count
from claimloom.operators.subtotals import compute_subtotals

# A KLL quantile sketch of this size takes about 25 KB and has a rank error below 0.3%.
QUANTILE_SKETCH_SIZE = 1_024

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def _monthly_quantile_sketches(claims: DataFrame) -> DataFrame:
    """Compute the count, min, max and KLL sketch per payer, month and non-empty measure."""
    measures = {
        "processing_days": claim.processing_days(),
        "claim_amount": col("claim_amount"),
        "payment_gap": claim.payment_gap(),
    }
    measures_df = claims.filter(isnotnull("payer_id")).select(
        "payer_id",
        claim.service_month().alias("month"),
        *(value.cast("double").alias(name) for name, value in measures.items()),
    )
    summaries = (
        struct(
            *alias_columns(
                measure=lit(name),
                value_count=count(name),
                min_value=F.min(name),
                max_value=F.max(name),
                sketch=kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE),
            )
        )
        for name in measures
    )
    return (
        measures_df.groupBy("payer_id", "month")
        .agg(array(*summaries).alias("summaries"))
        .select("payer_id", "month", inline("summaries"))
        .filter(col("value_count") > 0)
    )


def payer_percentiles(claims: DataFrame) -> DataFrame:
    """Return each measure's range and approximate p50 and p90 per payer, by month and overall.

    The ``all`` period is merged from the monthly sketches, so each claim is processed only once.
    """
    period = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    merged_sketch = kll_merge_agg_double("sketch")
    return (
        _monthly_quantile_sketches(claims)
        .withColumn("period", period)
        .groupBy("payer_id", "period", "measure")
        .agg(
            *alias_columns(
                value_count=F.sum("value_count"),
                min_value=F.min("min_value"),
                max_value=F.max("max_value"),
                p50=kll_sketch_get_quantile_double(merged_sketch, lit(0.5)),
                p90=kll_sketch_get_quantile_double(merged_sketch, lit(0.9)),
            )
        )
    )


def build_distinct_count_sketches(claims: DataFrame) -> DataFrame:
    """Count claims and build patient and provider HyperLogLog sketches per payer and month."""
    return claims.groupBy("payer_id", claim.service_month().alias("month")).agg(
        *alias_columns(
            total_claims=row_count(),
            patients=hll_sketch_agg("patient_id", SKETCH_PRECISION),
            providers=hll_sketch_agg("provider_id", SKETCH_PRECISION),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients and providers from sketches by payer, month, both and overall."""
    return compute_subtotals(
        sketches,
        {
            "payer_month": ["payer_id", "month"],
            "payer": ["payer_id"],
            "month": ["month"],
        },
        unique_patients=hll_sketch_estimate(hll_union_agg("patients")),
        active_providers=hll_sketch_estimate(hll_union_agg("providers")),
    )
