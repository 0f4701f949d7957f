"""Forecasts for new claims: denial risk, turnaround time and expected payment.

Each job trains on data available before a ``cutoff`` date, saves the model under its ``location``,
scores with the reloaded model, and writes ``predictions`` and ``quality.json`` alongside it.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, rint, when

from claimloom.functions import claims as claim
from claimloom.functions.measures import alias_columns, row_count, total
from claimloom.models.peers import ModelSpec, PeerModel, train
from claimloom.policy import APPROVED, DENIED, PENDING
from claimloom.schemas import MONEY
from claimloom.sources import files
from claimloom.sources.tables import Table

logger = logging.getLogger(__name__)

_MODEL_SPEC = ModelSpec(
    factors=(
        "provider_id",
        "payer_id",
        "icd10_code",
        "claim_type",
        "payer_and_type",
        "filing_delay",
    ),
    numbers=("log_amount",),
)


def _is_before(column: str, cutoff: date) -> Column:
    return col(column) < lit(cutoff)


def _fit_and_predict(
    tables: Mapping[str, DataFrame],
    target: Column,
    scoring_filter: Column,
    cutoff: date,
    location: str,
    binary: bool = False,
) -> tuple[PeerModel, DataFrame]:
    """Fit ``target`` on claims adjudicated before the cutoff; score those matching ``scoring_filter``."""
    training_filter = _is_before("submission_date", cutoff) & _is_before(
        "decision_date", cutoff
    )
    claims = tables["claims"].withColumns(
        {"actual": target, "label": target.cast("double")}
    )
    train(
        claims.filter(training_filter),
        tables,
        _MODEL_SPEC._replace(binary=binary),
        f"{location}/model",
    )
    model = PeerModel(claims.sparkSession, f"{location}/model")
    return model, model.predict(claims.filter(scoring_filter))


def _save_predictions(
    predictions: DataFrame,
    model: PeerModel,
    prediction_col: str,
    label_col: str,
    location: str,
) -> DataFrame:
    """Write the predictions, and evaluation metrics for the claims with a known outcome."""
    spark = predictions.sparkSession
    saved_df = Table(spark, f"{location}/predictions").replace(predictions)
    eval_df = saved_df.select(
        *alias_columns(guess=col(prediction_col), label=col(label_col).cast("double"))
    )
    eval_df, label = eval_df.dropna(), col("label")
    metric_exprs = alias_columns(
        judged_claims=row_count(),
        mean_prediction=avg("guess"),
        mean_outcome=avg(label),
        mean_squared_error=avg((col("guess") - label) ** 2),
        baseline_squared_error=avg((label - model.mean) ** 2),
    )
    metrics = {
        "training_claims": model.training_claims,
        **eval_df.agg(*metric_exprs).first().asDict(),
    }
    if model.design.binary and metrics["judged_claims"]:
        histogram = eval_df.groupBy(
            rint(col("guess") * 10_000).alias("guess"), label
        ).count()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="guess", weightCol="count"
        )
        metrics["area_under_roc"] = evaluator.evaluate(histogram)
    files.write_json(spark, f"{location}/quality.json", metrics)
    logger.info("Quality of %s: %s", prediction_col, metrics)
    return saved_df


def denial_risk(
    tables: Mapping[str, DataFrame], cutoff: date, location: str
) -> DataFrame:
    """Predict the denial probability of each claim submitted on or after the cutoff."""
    was_denied = when(claim.has_status(DENIED), True).when(
        claim.has_status(APPROVED), False
    )
    is_new = ~_is_before("submission_date", cutoff)
    model, scored_df = _fit_and_predict(
        tables, was_denied, is_new, cutoff, location, binary=True
    )
    predictions = scored_df.select(
        "claim_id",
        *alias_columns(denial_probability=col("prediction"), was_denied=col("actual")),
    )
    return _save_predictions(
        predictions, model, "denial_probability", "was_denied", location
    )


def turnaround(
    tables: Mapping[str, DataFrame], cutoff: date, location: str
) -> DataFrame:
    """Predict turnaround days and SLA breaches for claims submitted on or after the cutoff."""
    days = when(claim.processing_days() >= 0, claim.processing_days())
    model, scored_df = _fit_and_predict(
        tables, days, ~_is_before("submission_date", cutoff), cutoff, location
    )
    predicted_days = greatest("prediction", lit(0.0))
    predictions = scored_df.select(
        "claim_id",
        *alias_columns(
            predicted_days=predicted_days,
            actual_days=col("actual"),
            sla_threshold=claim.sla_threshold(),
            breach_expected=predicted_days > claim.sla_threshold(),
        ),
    )
    return _save_predictions(
        predictions, model, "predicted_days", "actual_days", location
    )


def pending_recovery(
    tables: Mapping[str, DataFrame], cutoff: date, location: str
) -> DataFrame:
    """Predict the payment for each positive bill that is pending or submitted on or after the cutoff.

    Also writes the ``expected_revenue`` table, which aggregates the pending claims by payer.
    """
    billed = col("claim_amount")
    paid_share = claim.clip(col("approved_amount").cast("double") / billed, 0.0, 1.0)
    actual_share = when(claim.has_status(DENIED), 0.0).when(
        claim.has_status(APPROVED), paid_share
    )
    is_pending_or_new = claim.has_status(PENDING) | ~_is_before(
        "submission_date", cutoff
    )
    filtered_tables = {**tables, "claims": tables["claims"].filter(billed > 0)}
    model, scored_df = _fit_and_predict(
        filtered_tables, actual_share, is_pending_or_new, cutoff, location
    )

    expected_share = claim.clip(col("prediction"), 0.0, 1.0).cast("decimal(10,9)")
    predictions = scored_df.select(
        "claim_id",
        "payer_id",
        "status",
        "claim_amount",
        *alias_columns(
            actual_share=col("actual"),
            expected_share=expected_share.cast("double"),
            expected_amount=(expected_share * billed).cast(MONEY),
        ),
    )
    saved_df = _save_predictions(
        predictions, model, "expected_share", "actual_share", location
    )
    Table(saved_df.sparkSession, f"{location}/expected_revenue").replace(
        _expected_revenue(saved_df)
    )
    return saved_df.drop("payer_id")


def _expected_revenue(predictions: DataFrame) -> DataFrame:
    return (
        predictions.filter(claim.has_status(PENDING))
        .groupBy("payer_id")
        .agg(
            *alias_columns(
                pending_claims=row_count(),
                total_at_risk=total("claim_amount"),
                expected_revenue=total("expected_amount"),
            )
        )
    )
