"""Peer-based anomaly detection for bills and payments.

Fixed rules miss an amount entered a hundred times too high, or a payment that is low only for its
payer. This module compares each claim with the expected values predicted from its peers.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    isnull,
    lit,
    log,
    percentile,
    rint,
    when,
)

from claimloom.functions.claims import clip, has_status
from claimloom.functions.measures import alias_columns
from claimloom.models.peers import ModelSpec, PeerModel, train
from claimloom.operators.joins import lookup_small
from claimloom.policy import APPROVED
from claimloom.schemas import MONEY
from claimloom.session import concurrently, materialise
from claimloom.sources.tables import Table

# The conventional outlier threshold for a robust z-score.
ANOMALY_THRESHOLD = 3.5

# Features used to predict both the log billed amount and the paid share.
_PEER_MODEL_SPEC = ModelSpec(
    ("provider_id", "icd10_code", "payer_id", "claim_type", "payer_and_type")
)
_MEASURES = ("log_bill", "share")

# Claim types with fewer values than this fall back to the global standard deviation.
MIN_CLAIMS_FOR_SPREAD = 30

# Clip the paid share to this range for training, so an extreme outlier cannot skew predictions.
_PAID_SHARE_BOUNDS = (0.0, 2.0)

_CLAIM_COLUMNS = (
    "claim_id",
    "provider_id",
    "payer_id",
    "icd10_code",
    "claim_type",
    "claim_amount",
)

_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.01


def _robust_stddev(residual: Column) -> Column:
    """Estimate the standard deviation from the interquartile range, which is robust to outliers.

    Residuals are bounded, so rounding leaves few distinct values and the exact percentile is cheap.
    """
    quartiles = percentile(rint(residual * 1000), [0.25, 0.75])
    stddev = (quartiles[1] - quartiles[0]) / 1000 / _NORMAL_IQR
    return greatest(stddev, lit(_MIN_SPREAD))


def _with_expected_values(
    claims: DataFrame, dimensions: Mapping[str, DataFrame], location: str
) -> DataFrame:
    """Add ``usual_log_bill`` and ``usual_share``, the values predicted from the other claims."""
    spark = claims.sparkSession

    def fit(measure: str) -> None:
        train_df = claims.withColumn("label", col(measure))
        train(train_df, dimensions, _PEER_MODEL_SPEC, f"{location}/{measure}")

    concurrently(spark, [partial(fit, measure) for measure in _MEASURES])
    expected_df = claims
    for measure in _MEASURES:
        model = PeerModel(spark, f"{location}/{measure}")
        expected_df = model.predict(expected_df, trained_on=True)
        expected_df = expected_df.withColumnRenamed("prediction", f"usual_{measure}")
    return expected_df


def _with_spreads(expected_df: DataFrame) -> DataFrame:
    """Add the robust standard deviation of each measure's residuals, by claim type."""
    residuals = {
        f"{name}_spread": col(name) - col(f"usual_{name}") for name in _MEASURES
    }
    global_stddevs = expected_df.agg(*map(_robust_stddev, residuals.values())).first()
    stddev_exprs = (
        when(count(residual) >= MIN_CLAIMS_FOR_SPREAD, _robust_stddev(residual))
        .otherwise(fallback)
        .alias(name)
        for (name, residual), fallback in zip(residuals.items(), global_stddevs)
    )
    stddevs_by_type = expected_df.groupBy("claim_type").agg(*stddev_exprs)
    return lookup_small(
        expected_df,
        stddevs_by_type,
        ["claim_type"],
        spread_by="claim_id",
        nulls_match=True,
    )


def _score_anomalies(expected_df: DataFrame, threshold: float) -> DataFrame:
    expected_share = col("usual_share")
    amount_score = (col("log_bill") - col("usual_log_bill")) / col("log_bill_spread")
    payment_score = (col("paid_share") - expected_share) / col("share_spread")
    finding = (
        when(isnull("log_bill"), "non-positive bill")
        .when(amount_score > threshold, "high bill")
        .when(amount_score < -threshold, "low bill")
        .when(payment_score > threshold, "high payment")
        .when(payment_score < -threshold, "low payment")
    )
    return _with_spreads(expected_df).select(
        *_CLAIM_COLUMNS,
        *alias_columns(
            expected_amount=exp("usual_log_bill").try_cast(MONEY),
            amount_score=amount_score,
            paid_share=col("paid_share"),
            expected_share=expected_share,
            payment_score=payment_score,
            anomaly_score=greatest(F.abs(amount_score), F.abs(payment_score)),
            finding=finding,
        ),
    )


def detect_billing_anomalies(
    tables: Mapping[str, DataFrame], location: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every claim's bill and payment, and write the anomalies to the ``findings`` table.

    Scores are robust z-scores, positive when above the expected value. ``anomaly_score`` is the
    larger absolute value of the two. Non-positive bills cannot be scored and are always flagged.
    """
    billed = when(col("claim_amount") > 0, col("claim_amount").cast("double"))
    paid_share = when(has_status(APPROVED), col("approved_amount") / billed)
    clipped_share = clip(paid_share, *_PAID_SHARE_BOUNDS)
    measures = {
        "log_bill": log(billed),
        "paid_share": paid_share,
        "share": clipped_share,
    }
    expected_df = _with_expected_values(
        tables["claims"].withColumns(measures), tables, location
    )
    expected_df = expected_df.select(
        *_CLAIM_COLUMNS, *measures, "usual_log_bill", "usual_share"
    )
    scored_df = _score_anomalies(materialise(expected_df, "expectations"), threshold)
    Table(scored_df.sparkSession, f"{location}/findings").replace(
        scored_df.dropna(subset=["finding"])
    )
    return scored_df
