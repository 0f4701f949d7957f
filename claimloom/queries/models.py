"""Forecasting, provider segmentation and billing anomaly detection queries."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.models import anomalies, forecasts, segments
from claimloom.queries.snapshot import TRAINING_CUTOFF
from claimloom.session import new_scratch_path
from claimloom.sources.inputs import read_input, read_inputs


def _read_model_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_inputs(
        spark, data_dir, "claims", "providers", "payers", "diagnosis_codes"
    )


def denial_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the denial probability of each new claim."""
    location = new_scratch_path(spark, "denial-risk")
    return forecasts.denial_risk(
        _read_model_inputs(spark, data_dir), TRAINING_CUTOFF, location
    )


def tat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new claim's turnaround time and whether it will breach its SLA."""
    location = new_scratch_path(spark, "turnaround-forecast")
    return forecasts.turnaround(
        _read_model_inputs(spark, data_dir), TRAINING_CUTOFF, location
    )


def pending_recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how much of each pending or new claim will be paid."""
    location = new_scratch_path(spark, "pending-recovery")
    return forecasts.pending_recovery(
        _read_model_inputs(spark, data_dir), TRAINING_CUTOFF, location
    )


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into four segments by turnaround time, denials and claim amount."""
    claims_df = read_input(spark, data_dir, "claims")
    return segments.provider_segments(
        claims_df, new_scratch_path(spark, "provider-segments")
    )


def unusual_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each claim's billed and paid amounts deviate from its peer group."""
    tables = read_inputs(spark, data_dir, "claims", "providers", "diagnosis_codes")
    return anomalies.detect_billing_anomalies(
        tables, new_scratch_path(spark, "unusual-billing")
    )
