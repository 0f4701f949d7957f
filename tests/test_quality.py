"""Tests for data quality rules, error flags and warehouse constraints."""

import pytest

from claimloom.operators import cleaning, constraints, quality
from claimloom.sources.inputs import WAREHOUSE_TABLES
from tests.support import (
    AS_OF,
    claims,
    decided_after,
    feed,
    make_dataframe,
    collect_by_key,
    values,
)

VIOLATIONS_BY_CHECK = {
    "no_null_claim_ids": {"claim_id": None},
    "no_null_claim_amounts": {"claim_amount": None},
    "positive_claim_amounts": {"claim_amount": 0, "status": "Denied"},
    "valid_status_values": {"status": None},
    "no_future_submission_dates": {"submission_date": "2025-01-06"},
    "approved_le_claimed": {"approved_amount": "100.01"},
    "approved_claims_have_amount": {"approved_amount": None},
    "duplicate_rate_under_1pct": {"patient_id": "P0"},
}


def make_enriched_claims(spark, *rows):
    claims_df = cleaning.flag_invalid_codes(cleaning.coerce_dates(feed(spark, *rows)))
    return cleaning.add_features(claims_df, AS_OF)


def warehouse(spark, **tables):
    return {name: make_dataframe(spark, name, []) for name in WAREHOUSE_TABLES} | tables


def test_valid_claims_pass_all_rules(spark):
    report_df = quality.validation_report(
        make_enriched_claims(spark, {}, {"approved_amount": 100}), AS_OF
    )
    assert values(report_df, "pass_count", "fail_count", "overall_status") == [
        (8, 0, "PASS")
    ]


@pytest.mark.parametrize("rule", VIOLATIONS_BY_CHECK)
def test_each_violation_fails_only_the_matching_rule(spark, rule):
    report = quality.validation_report(
        make_enriched_claims(spark, {}, VIOLATIONS_BY_CHECK[rule]), AS_OF
    ).first()
    assert [(result.rule, result.violations) for result in report.failed] == [(rule, 1)]
    assert report.overall_status == "FAIL"


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(100, ("FAIL", "Dup rate: 1.00%")), (101, ("PASS", "Dup rate: 0.99%"))],
)
def test_duplicate_rate_must_be_strictly_below_one_percent(spark, rows, expected):
    claims_df = make_enriched_claims(spark, *[{}] * (rows - 1), {"patient_id": "P0"})
    results = collect_by_key(
        quality.validate_clean_claims(claims_df, AS_OF), "rule", "status", "detail"
    )
    assert results[quality.DUPLICATE_RULE] == expected


def test_invalid_code_takes_precedence_over_sla_breach_and_high_amount_is_critical(
    spark,
):
    late_decision = decided_after(31)
    claims_df = make_enriched_claims(
        spark,
        {**late_decision, "icd10_code": "?", "claim_amount": "5000.01"},
        {**late_decision, "claim_amount": 5000},
        {**late_decision, "claim_amount": None},
        {},
    )
    assert collect_by_key(
        quality.error_flags(claims_df), "ingest_seq", "error_type", "error_severity"
    ) == {
        0: ("Invalid ICD-10 Code", "Critical"),
        1: ("SLA Breach", "Major"),
        2: ("SLA Breach", "Major"),
    }


def test_nulls_pass_unique_key_check_but_fail_primary_key_check(spark):
    tables = {"providers": make_dataframe(spark, "providers", [{"provider_id": 1}, {}])}
    keys = [key for key in constraints.WAREHOUSE_KEYS if key.table == "providers"]
    duplicates = constraints.find_duplicate_keys(tables, keys)
    statuses = collect_by_key(
        constraints.check_unique_keys(tables, duplicates, keys), "key_kind", "status"
    )
    assert statuses == {"primary": "FAIL", "unique": "PASS"}


def test_null_foreign_key_is_not_a_violation(spark):
    null_keys = dict.fromkeys(["patient_id", "provider_id", "payer_id", "icd10_code"])
    tables = warehouse(
        spark,
        claims=claims(
            spark, null_keys, null_keys | {"payer_id": 1}, null_keys | {"payer_id": 2}
        ),
        payers=make_dataframe(spark, "payers", [{"payer_id": 1}]),
    )
    assert values(constraints.check_foreign_keys(tables)) == [
        ("claims", "payer_id", 2, "2")
    ]


def test_max_length_counts_characters_and_nulls_fail_only_required_columns(spark):
    rows = [{"provider_name": "A", "state": "😀" * 5}, {"state": "NY    "}]
    results_df = constraints.check_columns(
        warehouse(spark, providers=make_dataframe(spark, "providers", rows))
    )
    failures = collect_by_key(
        results_df.filter("status = 'FAIL'"), "column_name", "rule", "violations"
    )
    assert failures == {"provider_name": ("not_null", 1), "state": ("max_length", 1)}
