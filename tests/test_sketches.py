"""Tests that approximate queries stay within their error bounds."""

from collections import defaultdict

import pytest

from claimloom.queries import cleaning, warehouse
from tests.support import run_sql, values


@pytest.fixture(params=["awkward", "empty", "sf0.1"])
def data_dir(request, data_root, awkward_dir, empty_dir):
    dataset_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    return dataset_dirs.get(request.param, str(data_root / request.param))


def assert_quantile(estimate, sample, quantile, slack):
    assert sum(value < estimate for value in sample) <= (quantile + slack) * len(sample)
    assert sum(value > estimate for value in sample) <= (1 - quantile + slack) * len(
        sample
    )


def test_imputed_median_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT ingest_seq, provider_specialty, claim_amount FROM raw_claims
             WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL"""
    amounts_by_specialty = defaultdict(list)
    null_amount_seqs = []
    for seq, specialty, amount in zip(*run_sql(sql, data_dir).to_pydict().values()):
        if amount is None:
            null_amount_seqs.append(seq)
        else:
            for key in {specialty, None}:
                amounts_by_specialty[key].append(amount)

    imputed = values(cleaning.approx_impute_amounts(spark, data_dir))
    distinct_imputations = {row[1:] for row in imputed}
    assert sorted(row[0] for row in imputed) == sorted(null_amount_seqs)
    assert len(distinct_imputations) == len(
        {specialty for specialty, _, _ in distinct_imputations}
    )
    for specialty, basis_rows, amount in distinct_imputations:
        assert basis_rows == len(amounts_by_specialty[specialty])
        assert (amount is None) == (basis_rows == 0)
        assert_quantile(amount, amounts_by_specialty[specialty], 0.5, slack=0.005)


def test_payer_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """
    SELECT payer_id, period, measure, list(value) FROM (
        UNPIVOT (SELECT payer_id, unnest([strftime(service_date, '%Y-%m'), 'all']) AS period,
                        (decision_date - submission_date)::DOUBLE AS processing_days,
                        claim_amount::DOUBLE AS claim_amount,
                        (claims.claim_amount - approved_amount)::DOUBLE AS payment_gap
                 FROM claims WHERE payer_id IS NOT NULL)
        ON processing_days, claim_amount, payment_gap INTO NAME measure VALUE value)
    GROUP BY ALL"""
    samples = {
        row[:3]: row[3] for row in zip(*run_sql(sql, data_dir).to_pydict().values())
    }

    report = warehouse.approx_payer_percentiles(spark, data_dir)
    actual = {row[:3]: row[3:] for row in values(report)}
    assert actual.keys() == samples.keys()
    for key, (count, min_value, max_value, median, p90) in actual.items():
        sample = samples[key]
        assert (count, min_value, max_value) == (len(sample), min(sample), max(sample))
        assert min_value <= median <= p90 <= max_value
        assert_quantile(median, sample, 0.5, slack=0.01)
        assert_quantile(p90, sample, 0.9, slack=0.01)


def test_distinct_count_error_is_within_five_percent(spark, data_dir):
    sql = """
    SELECT ['payer_month', 'payer', 'month', 'total'][grouping(payer_id, month) + 1], payer_id,
           month, count(*), count(DISTINCT patient_id), count(DISTINCT provider_id)
    FROM (SELECT *, date_trunc('month', service_date)::DATE AS month FROM claims)
    GROUP BY CUBE (payer_id, month)"""
    expected = {
        row[:3]: row[3:] for row in zip(*run_sql(sql, data_dir).to_pydict().values())
    }

    actual = {
        row[:3]: row[3:]
        for row in values(warehouse.approx_unique_patients(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (claim_count, *estimates) in actual.items():
        assert claim_count == expected[key][0]
        for estimate, exact_count in zip(estimates, expected[key][1:]):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )
