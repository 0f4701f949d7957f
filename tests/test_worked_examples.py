"""Tests that compare reports with hand-calculated results on small synthetic datasets.

The default claim is an approved outpatient claim billed at 100 and paid at 90, with a service date
of 1 March 2024. It is submitted the next day and decided five days after submission.
"""

from datetime import date
from decimal import Decimal

import pytest

from claimloom.operators import cleaning, duplicates, quality
from claimloom.reports.warehouse import denials, overview, rankings, revenue, tickets
from claimloom.reports.warehouse.turnaround import decision_curve
from claimloom.sources import inputs
from tests.support import (
    AS_OF,
    SUBMITTED,
    claims,
    decided_after,
    feed,
    make_dataframe,
    collect_by_key,
    values,
)

PENDING = {"status": "Pending", "approved_amount": None, "decision_date": None}
DENIED = {"status": "Denied", "approved_amount": None, "denial_reason": "Late"}
SLA_BREACH = decided_after(31)
MARCH = date(2024, 3, 1)


def clean(spark, *rows):
    flagged_df = cleaning.flag_invalid_codes(cleaning.coerce_dates(feed(spark, *rows)))
    return cleaning.add_features(flagged_df, AS_OF)


def make_denied_claim(reason, amount=100):
    return DENIED | {"denial_reason": reason, "claim_amount": amount}


def test_status_distribution_keeps_null_and_variant_statuses(spark):
    rows = [{"claim_amount": "0.01"}, {"claim_amount": 0}, {}, {"claim_amount": -100}]
    rows += [DENIED | {"status": "denied"}] * 2 + [{"status": None}]
    assert values(overview.status_distribution(claims(spark, *rows))) == [
        ("Approved", 4, 57.14, 0.0, Decimal("0.01"), 360),
        ("denied", 2, 28.57, 100.0, 200, 0),
        (None, 1, 14.29, 100.0, 100, 90),
    ]


def test_approval_rate_change_uses_previous_month_with_data(spark):
    july_claim = {"service_date": "2024-07-31"}
    claims_df = claims(
        spark, {}, DENIED, july_claim, *[july_claim | {"status": None}] * 7
    )
    assert sorted(values(overview.approval_rate_change(claims_df))) == [
        (MARCH, 50.0, None),
        (date(2024, 7, 1), 12.5, -37.5),
    ]


def test_executive_kpis(spark):
    rows = (
        {},
        DENIED | decided_after(10) | {"patient_id": 2},
        PENDING | {"provider_id": None},
    )
    assert values(overview.executive_kpis(claims(spark, *rows))) == [
        (3, 1, 1, 1, 33.33, 33.33, 7.5, 300, 90, 30.0, 100.0, 1, 1, 2)
    ]


def test_providers_are_grouped_by_name_and_ranked_by_unrounded_turnaround(spark):
    names = {
        1: "Twin",
        2: "Twin",
        3: "Ash",
        4: "Birch",
        5: "Idle",
        6: "Oak",
        7: "Unused",
    }
    provider_rows = (
        {"provider_id": key, "provider_name": name} for key, name in names.items()
    )
    providers = make_dataframe(spark, "providers", provider_rows)
    tat_days = [
        (1, 2),
        (2, 8),
        (3, 5),
        *[(4, 5)] * 29,
        (4, 6),
        (5, None),
        (6, -1),
        (99, 1),
    ]
    claims_df = claims(
        spark, *({"provider_id": key, **decided_after(n)} for key, n in tat_days)
    )
    assert sorted(values(rankings.provider_tat_quartiles(claims_df, providers))) == [
        ("Ash", 5.0, 2, 1),
        ("Birch", 5.0, 4, 3),
        ("Idle", None, 5, 4),
        ("Oak", -1.0, 1, 1),
        ("Twin", 5.0, 2, 2),
    ]


def test_denial_impact_running_total_is_ordered_by_cost_then_reason(spark):
    rows = (
        make_denied_claim("b", 50),
        make_denied_claim("b", 50),
        make_denied_claim("B"),
        make_denied_claim("", 300),
        make_denied_claim(None),
        {},
    )
    assert values(denials.denial_impact(claims(spark, *rows))) == [
        ("", 1, 25.0, 300, 300.0, 300),
        ("B", 1, 25.0, 100, 100.0, 400),
        ("b", 2, 50.0, 100, 50.0, 500),
    ]


def test_error_impact_counts_each_claim_once_per_error_type(spark):
    errors = [
        (0, "Code"),
        (0, "Code"),
        (1, "Code"),
        (1, None),
        (9, "Lost"),
        (None, "Lost"),
    ]
    error_rows = (
        {"error_id": n, "claim_id": c, "error_type": t}
        for n, (c, t) in enumerate(errors)
    )
    claims_df = claims(spark, {}, DENIED | decided_after(10), PENDING)
    assert set(
        values(
            tickets.error_impact(
                claims_df, make_dataframe(spark, "claim_errors", error_rows)
            )
        )
    ) == {
        (True, "Code", 2, 200, 100, 50.0, 7.5),
        (True, None, 1, 100, 100, 100.0, 10.0),
        (False, None, 1, 100, 0, 0.0, None),
    }


def test_rollup_distinguishes_null_keys_from_subtotals(spark):
    payers = make_dataframe(spark, "payers", [{"payer_id": 1, "payer_type": "Public"}])
    paid_claims = {"approved_amount": 80}, {"approved_amount": 79}
    claims_df = claims(spark, *paid_claims, DENIED | {"payer_id": None})
    known_payer_totals = (2, 200, 159, 0, 0, 21)
    null_payer_totals = (1, 100, 0, 100, 0, 0)
    assert set(values(revenue.revenue_at_risk_rollup(claims_df, payers))) == {
        ("month", "Public", 1, MARCH, *known_payer_totals),
        ("payer", "Public", 1, None, *known_payer_totals),
        ("payer_type", "Public", None, None, *known_payer_totals),
        ("month", None, None, MARCH, *null_payer_totals),
        ("payer", None, None, None, *null_payer_totals),
        ("payer_type", None, None, None, *null_payer_totals),
        ("total", None, None, None, 3, 300, 159, 100, 0, 21),
    }


def test_decision_curve_excludes_decided_claims_without_decision_date(spark):
    claims_df = claims(
        spark, {}, decided_after(9), decided_after(None), DENIED | decided_after(None)
    )
    curve = decision_curve(claims_df, AS_OF).orderBy("days")
    assert values(curve, "days", "waiting", "share_decided") == [
        (5, 2, 0.5),
        (9, 1, 1.0),
    ]


def test_sources_are_validated_independently(spark):
    fax_row = {"source_name": "fax", "patient_id": "P0"}
    raw_df = feed(
        spark,
        {},
        fax_row,
        fax_row | {"claim_id": None},
        fax_row | {"claim_amount": 0, "status": None},
    )
    results = quality.validate_sources(raw_df, AS_OF)
    assert results.count() == 16
    assert set(values(results.filter("status = 'FAIL'"))) == {
        ("fax", rule, 3, 1, "FAIL")
        for rule in (
            "no_null_claim_ids",
            "positive_claim_amounts",
            "valid_status_values",
            "duplicate_rate_under_1pct",
        )
    }
    summary = inputs.extraction_summary(inputs.extraction_log(raw_df, SUBMITTED))
    assert sorted(values(summary)) == [("fax", 3, 2, 4), ("portal", 1, 2, 4)]


@pytest.mark.parametrize(("rows", "status"), [(100, "FAIL"), (101, "PASS")])
def test_duplicate_rate_must_be_below_one_percent(spark, rows, status):
    cleaned_df = clean(spark, {"patient_id": "P1"}, *[{}] * (rows - 1))
    results = collect_by_key(
        quality.validate_clean_claims(cleaned_df, AS_OF), "rule", "violations", "status"
    )
    assert results[quality.DUPLICATE_RULE] == (1, status)


def test_claim_is_listed_once_per_violated_rule(spark):
    cleaned_df = clean(
        spark, {"approved_amount": 100}, {"claim_amount": -5}, {"approved_amount": None}
    )
    assert sorted(
        values(quality.rule_violations(cleaned_df, AS_OF), "ingest_seq", "rule")
    ) == [
        (1, "approved_le_claimed"),
        (1, "positive_claim_amounts"),
        (2, "approved_claims_have_amount"),
    ]


def test_attribute_conflicts_include_only_ids_with_multiple_variants(spark):
    raw_df = feed(
        spark,
        {},
        {"provider_name": None},
        {},
        {"provider_id": None, "provider_name": "X"},
    )
    assert set(values(duplicates.attribute_conflicts(raw_df))) == {
        ("provider", "1", "North Clinic", "Heart", None, 2, 2, True),
        ("provider", "1", None, "Heart", None, 1, 1, False),
    }
