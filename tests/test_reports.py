"""Tests for report edge cases, using small datasets with hand-calculated results."""

from datetime import date, timedelta

import pytest

from claimloom.operators import cleaning
from claimloom.reports.warehouse import (
    backlog,
    denials,
    overview,
    rankings,
    revenue,
    tickets,
    turnaround,
)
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


def clean(spark, *rows):
    return cleaning.add_features(cleaning.coerce_dates(feed(spark, *rows)), AS_OF)


def make_submissions(*attempts):
    return [
        {"submission_date": SUBMITTED + timedelta(n), "status": status}
        for n, status in attempts
    ]


@pytest.fixture(scope="module")
def dimensions(spark):
    return {
        "providers": make_dataframe(
            spark, "providers", ({"provider_id": n} for n in (1, 2, 3))
        ),
        "payers": make_dataframe(
            spark, "payers", ({"payer_id": n, "payer_name": "Y"} for n in (1, 2))
        ),
        "diagnosis_codes": make_dataframe(spark, "diagnosis_codes", []),
    }


def test_percentiles_are_interpolated(spark):
    report = turnaround.tat_percentiles(
        claims(spark, *map(decided_after, (1, 2, 3, 10, None)))
    )
    assert values(report, "claim_count", "median_tat_days", "p90_tat_days") == [
        (4, 2.5, 7.9)
    ]


def test_provider_ranking_ties_on_rounded_turnaround(spark, dimensions):
    tat_days = {1: [10] * 24 + [11], 2: [10], 3: [11]}
    rows = [
        {"provider_id": key, **decided_after(n)}
        for key in tat_days
        for n in tat_days[key]
    ]
    ranking = rankings.provider_ranking(claims(spark, *rows), dimensions["providers"])
    actual = values(ranking, "provider_id", "tat_rank_best", "tat_quartile")
    assert actual == [(1, 1, 1), (2, 1, 2), (3, 3, 3)]


def test_approval_rate_change_is_rounded_once_and_skips_empty_months(spark):
    statuses = {1: ["Approved", "Denied", None], 6: ["Approved", "Approved", "Denied"]}
    rows = [
        {"service_date": date(2024, m, 9), "status": s}
        for m in statuses
        for s in statuses[m]
    ]
    trend = overview.monthly_trend(claims(spark, *rows))
    actual = values(trend, "approval_rate_pct", "mom_approval_rate_change")
    assert actual == [(33.33, None), (66.67, 33.33)]


def test_leap_day_birthday_is_march_first_in_non_leap_years(spark):
    patients = make_dataframe(
        spark, "patients", [{"patient_id": 1, "date_of_birth": date(2012, 2, 29)}]
    )
    service_dates = [date(2012, 2, 28), date(2022, 2, 28), date(2022, 3, 1)]
    claims_df = claims(spark, *({"service_date": day} for day in service_dates))
    cohorts = overview.patient_cohort_outcomes(claims_df, patients)
    assert collect_by_key(cohorts, "age_decade", "total_claims") == {
        None: 1,
        0: 1,
        10: 1,
    }


def test_resolution_time_counts_only_resolved_tickets(spark):
    ticket = {"claim_id": 0, "detected_at": "2024-03-01 10:00:00"}
    errors = make_dataframe(
        spark, "claim_errors", [ticket, ticket | {"resolved_at": "2024-03-01 11:30:00"}]
    )
    assert values(tickets.error_resolution(errors)) == [
        (None, None, 1, 2, 1, 1, 50.0, 1.5)
    ]


def test_ticket_resolved_before_detection_is_not_counted_as_reopened(spark):
    intervals = [("2024-03-09", "2024-03-01"), ("2024-03-02", None)]
    rows = [
        {"error_id": n, "claim_id": 0, "detected_at": detected, "resolved_at": resolved}
        for n, (detected, resolved) in enumerate(intervals)
    ]
    report = tickets.repeated_errors(
        claims(spark, {}), make_dataframe(spark, "claim_errors", rows)
    )
    assert values(report, "tickets", "reopened_tickets") == [(2, 1)]


def test_stuck_claims_are_prioritised_by_age(spark, dimensions):
    rows = [
        PENDING | {"submission_date": AS_OF - timedelta(age)}
        for age in (15, 16, 31, 46)
    ]
    errors = make_dataframe(
        spark, "claim_errors", [{"claim_id": 1}, {"claim_id": 2, "resolved_at": AS_OF}]
    )
    bottlenecks = backlog.pending_bottlenecks(
        claims(spark, *rows), **dimensions, claim_errors=errors, as_of=AS_OF
    )
    actual = values(bottlenecks, "priority_flag", "error_count")
    assert actual == [("CRITICAL", 0), ("HIGH", 0), ("MEDIUM", 1)]


def test_backlog_includes_submission_date_and_excludes_decision_date(spark):
    claims_df = claims(spark, *map(decided_after, (17, 0, -4)))
    report = backlog.pending_backlog_daily(
        claims_df, date(2024, 3, 1), date(2024, 3, 19)
    )
    actual = values(report.orderBy("backlog_date"), "open_claims", "stuck_claims")
    assert actual == [(0, 0), *[(1, 0)] * 16, (1, 1), (0, 0)]


def test_recovery_is_counted_per_prior_denial_but_once_per_chain(spark):
    claims_df = claims(
        spark, *make_submissions((0, "Denied"), (1, "Denied"), (2, "Approved"))
    )
    assert values(denials.resubmission_success(claims_df)) == [
        (None, 2, 2, 1, 66.67, 180)
    ]
    chains = denials.resubmission_chains(claims_df)
    assert values(chains, "attempts", "days_elapsed", "recovered_amount") == [
        (3, 2, 90)
    ]


def test_same_day_submissions_are_not_chained(spark):
    claims_df = claims(
        spark, *make_submissions((0, "Denied"), *[(1, "Denied")] * 3, (2, "Pending"))
    )
    chains = collect_by_key(
        denials.resubmission_chains(claims_df), "first_claim_id", "last_claim_id"
    )
    assert chains == {0: 1, 2: 2, 3: 4}


def test_decision_curve_censors_pending_claims_at_their_current_age(spark):
    as_of = SUBMITTED + timedelta(30)
    recent_claim = PENDING | {"submission_date": as_of - timedelta(7)}
    claims_df = claims(
        spark, recent_claim, PENDING, *map(decided_after, (5, 10, 31, -2))
    )
    curve = turnaround.decision_curve(claims_df, as_of).orderBy("days")
    assert values(curve, "days", "waiting", "decided") == [(5, 5, 1), (10, 3, 1)]
    assert values(curve, "share_decided") == pytest.approx([1 / 5, 1 - 4 / 5 * 2 / 3])


def test_overpayment_sums_all_but_highest_payment_per_payer(spark):
    rows = [{"approved_amount": paid} for paid in (90, 70, 95, 0)] + [
        {"payer_id": 2},
        PENDING,
    ]
    report = revenue.double_payments(claims(spark, *rows))
    assert values(report, "payments", "total_paid", "overpaid") == [(3, 255, 160)]


def test_provider_turnaround_is_adjusted_for_payer_mix(spark):
    pairs = [(1, 1)] * 3 + [(1, 2), (2, 1)] + [(2, 2)] * 3
    rows = [
        {"provider_id": provider, "payer_id": payer, **decided_after(10 * payer)}
        for provider, payer in pairs
    ]
    effects = turnaround.bottleneck_attribution(claims(spark, *rows), sweeps=3)
    providers = effects.filter("factor = 'provider'")
    assert collect_by_key(providers, "member", "avg_tat_days") == {"1": 12.5, "2": 17.5}
    assert values(providers, "adjusted_tat_days") == pytest.approx([15, 15])
