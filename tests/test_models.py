"""Tests for forecasts (evaluated on held-out claims), segmentation and anomaly detection."""

import json
import random
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from claimloom.models import anomalies, forecasts, segments
from claimloom.queries import models
from claimloom.queries.catalog import discover_queries
from claimloom.sources.inputs import read_inputs
from claimloom.sources.tables import Table
from tests.support import claims, decided_after, make_dataframe, collect_by_key, values

CUTOFF = date(2024, 7, 1)
TABLES = ("claims", "providers", "payers", "diagnosis_codes")

# Claims whose categorical values are null or absent from the training data.
NULL_AND_UNSEEN_CATEGORY_ROWS = [
    dict.fromkeys(["provider_id", "payer_id", "icd10_code", "claim_type", "status"]),
    {"provider_id": -1, "payer_id": 2**62, "icd10_code": "", "claim_type": "診療"},
]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_inputs(spark, str(data_root / "sf0.01"), *TABLES)


def read_quality_report(location):
    return json.loads(Path(location, "quality.json").read_text())


def test_denial_risk_meets_auc_threshold_and_is_calibrated(tables, location):
    scored = (
        forecasts.denial_risk(tables, CUTOFF, location).dropna().toArrow().to_pandas()
    )
    risk = scored.denial_probability
    denied = scored.was_denied
    auc = (risk.rank()[denied].mean() - (denied.sum() + 1) / 2) / (~denied).sum()
    assert auc >= 0.66
    assert risk.mean() == pytest.approx(denied.mean(), abs=0.04)
    assert read_quality_report(location)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_turnaround_outperforms_mean_baseline(tables, location):
    scored = (
        forecasts.turnaround(tables, CUTOFF, location).dropna().toArrow().to_pandas()
    )
    mse = ((scored.predicted_days - scored.actual_days) ** 2).mean()
    assert mse <= 0.95 * scored.actual_days.var(ddof=0)
    assert scored.breach_expected.equals(scored.predicted_days > scored.sla_threshold)


def test_recovery_outperforms_mean_baseline_and_payer_totals_reconcile(
    spark, tables, location
):
    scored = forecasts.pending_recovery(tables, CUTOFF, location).toArrow().to_pandas()
    mse = ((scored.expected_share - scored.actual_share) ** 2).mean()
    assert mse <= 0.95 * scored.actual_share.var(ddof=0)
    payer_totals = values(
        Table(spark, f"{location}/expected_revenue").read(), "expected_revenue"
    )
    assert sum(payer_totals) == scored.expected_amount[scored.status == "Pending"].sum()


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.denial_risk, "denial_probability"),
        (forecasts.turnaround, "predicted_days"),
        (forecasts.pending_recovery, "expected_share"),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    tables, tmp_path, forecast, column
):
    label_cols = ("status", "decision_date", "approved_amount", "denial_reason")
    is_training = col("submission_date") < CUTOFF
    masked_df = tables["claims"].withColumns(
        {c: when(is_training, col(c)) for c in label_cols}
    )
    first_df = forecast(tables, CUTOFF, f"{tmp_path}/first")
    second_df = forecast(
        tables | {"claims": masked_df.repartition(5)}, CUTOFF, f"{tmp_path}/second"
    )
    assert collect_by_key(first_df, "claim_id", column) == collect_by_key(
        second_df, "claim_id", column
    )


def test_strict_payer_has_higher_denial_risk_and_lower_recovery(spark, tmp_path):
    lenient_rows = [{"payer_id": 1}] * 180 + [{"payer_id": 1, "status": "Denied"}] * 20
    strict_rows = [{"payer_id": 2}] * 60 + [{"payer_id": 2, "status": "Denied"}] * 140
    holdout_rows = [
        row | {"submission_date": CUTOFF}
        for row in (lenient_rows[0], strict_rows[0], *NULL_AND_UNSEEN_CATEGORY_ROWS)
    ]
    inputs = {"claims": claims(spark, *holdout_rows, *lenient_rows, *strict_rows)}

    risk_df = forecasts.denial_risk(inputs, CUTOFF, f"{tmp_path}/risk")
    expected_risks = {0: 0.1, 1: 0.7, 2: 0.4, 3: 0.4}
    assert collect_by_key(risk_df, "claim_id", "denial_probability") == pytest.approx(
        expected_risks, abs=0.08
    )
    recovery_df = forecasts.pending_recovery(inputs, CUTOFF, f"{tmp_path}/money")
    expected_shares = {
        claim_id: 0.9 * (1 - risk) for claim_id, risk in expected_risks.items()
    }
    assert collect_by_key(recovery_df, "claim_id", "expected_share") == pytest.approx(
        expected_shares, abs=0.05
    )


def test_unseen_provider_prediction_falls_back_to_specialty(spark, location):
    specialties = {1: "Quick", 2: "Slow", 3: "Quick", 4: "Slow"}
    provider_rows = (
        {"provider_id": key, "specialty": name} for key, name in specialties.items()
    )
    train_rows = [
        {"provider_id": 1, **decided_after(5)},
        {"provider_id": 2, **decided_after(45)},
    ]
    holdout_rows = [
        {"provider_id": key, "submission_date": CUTOFF} for key in (3, 99, 4)
    ]
    inputs = {
        "claims": claims(spark, *holdout_rows, *train_rows * 200),
        "providers": make_dataframe(spark, "providers", provider_rows),
    }
    predictions = collect_by_key(
        forecasts.turnaround(inputs, CUTOFF, location), "claim_id", "predicted_days"
    )
    assert predictions == pytest.approx({0: 5, 1: 25, 2: 45}, abs=4)


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (models.denial_risk_model, "denial_probability", 1),
        (models.tat_model, "predicted_days", 10**7),
        (models.pending_recovery_model, "expected_share", 1),
    ],
)
def test_edge_case_predictions_are_in_range(spark, awkward_dir, query, column, highest):
    predictions = collect_by_key(query(spark, awkward_dir), "claim_id", column)
    assert predictions
    assert all(0 <= prediction <= highest for prediction in predictions.values())


@pytest.mark.parametrize("query", discover_queries(models).values())
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_segments_are_compact_and_deterministic(spark, tables, location):
    assignments = (
        segments.provider_segments(tables["claims"], location).toArrow().to_pandas()
    )
    features = assignments[list(segments.MEASURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(assignments.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(assignments)), assignments.segment - 1
    ]

    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.avg_tat_days.is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (scaled_features**2).to_numpy().sum()
    sizes = collect_by_key(
        Table(spark, f"{location}/segment_centres").read(), "segment", "providers"
    )
    assert sizes == assignments.segment.value_counts().to_dict()

    rerun_df = segments.provider_segments(tables["claims"].repartition(5), location)
    assert collect_by_key(rerun_df, "provider_id", "segment") == dict(
        zip(assignments.provider_id, assignments.segment)
    )


def test_segments_recover_synthetic_clusters_and_ignore_invalid_claims(spark, location):
    tat_days = {provider: 20 * (provider % 4) + provider // 4 for provider in range(12)}
    rows = [
        {"provider_id": provider, **decided_after(n)}
        for provider, n in tat_days.items()
    ] * 10
    invalid = [
        {"provider_id": None},
        {"claim_amount": 0},
        decided_after(-1),
        decided_after(None),
    ]
    low_volume = [{"provider_id": 99}] * 9
    segments_df = segments.provider_segments(
        claims(spark, *rows, *invalid * 10, *low_volume), location
    )
    expected = {provider: (10, provider % 4 + 1) for provider in tat_days}
    assert (
        collect_by_key(segments_df, "provider_id", "total_claims", "segment")
        == expected
    )


def test_anomalies_are_detected_relative_to_claim_type(spark, location):
    rng = random.Random(5)

    def make_claim(claim_type, base_amount, share=0.8):
        amount = base_amount * rng.uniform(0.8, 1.25)
        paid = amount * share * rng.uniform(0.9, 1.1)
        amounts = {"claim_amount": round(amount, 2), "approved_amount": round(paid, 2)}
        return {"claim_type": claim_type, **amounts}

    outliers = {
        "high bill": make_claim("Pharmacy", 9_000),
        "low bill": make_claim("Inpatient", 50),
        "low payment": make_claim("Pharmacy", 50, share=0.2),
        "high payment": make_claim("Pharmacy", 50, share=1.5),
        "non-positive bill": make_claim("Pharmacy", 0),
    }
    inliers = [
        make_claim(*profile)
        for profile in [("Pharmacy", 50), ("Inpatient", 9_000)] * 300
    ]
    inputs = {
        "claims": claims(
            spark, *outliers.values(), *inliers, *NULL_AND_UNSEEN_CATEGORY_ROWS
        )
    }
    findings = collect_by_key(
        anomalies.detect_billing_anomalies(inputs, location), "claim_id", "finding"
    )
    assert len(findings) == len(outliers) + len(inliers) + len(
        NULL_AND_UNSEEN_CATEGORY_ROWS
    )
    assert [findings[n] for n in range(len(outliers) + len(inliers))] == [
        *outliers,
        *[None] * 600,
    ]


def test_anomalies_use_claim_type_dispersion_and_provider_payment_baseline(
    spark, location
):
    rng = random.Random(6)

    def make_claim(claim_type, amount, provider_id, share):
        amounts = {
            "claim_amount": round(amount, 2),
            "approved_amount": round(amount * share, 2),
        }
        return {"claim_type": claim_type, "provider_id": provider_id, **amounts}

    def make_inlier(claim_type, sigma, provider_id):
        share = {1: 0.9, 2: 0.3}[provider_id] + rng.uniform(-0.02, 0.02)
        return make_claim(
            claim_type, 500 * rng.lognormvariate(0, sigma), provider_id, share
        )

    profiles = [
        ("Pharmacy", 0.05),
        ("Inpatient", 1),
        ("Inpatient", 1),
        ("Inpatient", 1),
    ]
    inliers = [
        make_inlier(*profile, provider)
        for profile in profiles
        for provider in (1, 2)
        for _ in range(150)
    ]
    high_bill_rows = make_claim("Pharmacy", 1_500, 1, 0.9), make_claim(
        "Inpatient", 1_500, 1, 0.9
    )
    low_payment_rows = make_claim("Inpatient", 500, 1, 0.3), make_claim(
        "Inpatient", 500, 2, 0.3
    )
    inputs = {"claims": claims(spark, *high_bill_rows, *low_payment_rows, *inliers)}
    findings = collect_by_key(
        anomalies.detect_billing_anomalies(inputs, location), "claim_id", "finding"
    )
    assert [findings[n] for n in range(4)] == ["high bill", None, "low payment", None]


def test_injected_anomalies_are_detected_with_few_false_positives(tables, location):
    # Inject synthetic data entry errors: bills entered in cents and payments missing a digit.
    bucket = pmod(F.hash("claim_id"), 100)
    billed = col("claim_amount")
    paid = col("approved_amount")
    label = when(billed <= 0, None).when(bucket == 0, "high bill")
    label = label.when(
        (bucket == 1) & (col("status") == "Approved") & (paid > 0), "low payment"
    )
    labelled_df = tables["claims"].withColumn("slip", label)
    corrupted_df = labelled_df.withColumns(
        {
            "claim_amount": when(col("slip") == "high bill", billed * 100).otherwise(
                billed
            ),
            "approved_amount": when(col("slip") == "low payment", paid / 10).otherwise(
                paid
            ),
        }
    )
    scores_df = anomalies.detect_billing_anomalies(
        tables | {"claims": corrupted_df}, location
    )

    labels = collect_by_key(labelled_df, "claim_id", "slip")
    findings = collect_by_key(scores_df, "claim_id", "finding")
    assert findings.keys() == labels.keys()
    for expected, min_recall in {
        "high bill": 0.8,
        "low payment": 0.8,
        None: 0.95,
    }.items():
        is_correct = [
            findings[claim] == expected for claim in labels if labels[claim] == expected
        ]
        assert np.mean(is_correct) >= min_recall
