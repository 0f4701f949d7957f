"""Edge-case tests for parsing, exact division and derived columns."""

import csv
import hashlib
import itertools
import math
import random
import re
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from claimloom.functions import exact, parsing
from claimloom.operators.cleaning import add_features, coerce_dates
from tests.awkward_tables import BAD_DATES
from tests.support import AS_OF, decided_after, feed, values


def apply_column_function(spark, function, *columns):
    df = spark.createDataFrame(
        pa.table({f"c{n}": column for n, column in enumerate(columns)})
    )
    return values(df.select(function(*map(col, df.columns)).alias("result")), "result")


def compute_feature(spark, name, rows):
    return values(add_features(coerce_dates(feed(spark, *rows)), AS_OF), name)


def test_iso_date_parses_only_valid_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    parsed = apply_column_function(spark, parsing.iso_date, [*valid, *BAD_DATES])
    assert parsed == [*map(date.fromisoformat, valid), *[None] * len(BAD_DATES)]


def test_amount_parses_only_plain_decimals(spark):
    valid = ["0", "-12.5", "007.50", "9999999999.99"]
    invalid = [
        "$310.40",
        "NaN",
        "1e3",
        "12345678901",
        "1.005",
        ".5",
        "5.",
        "+5",
        " 5",
        "5\n",
        "",
    ]
    assert apply_column_function(spark, parsing.amount, valid + invalid) == [
        *map(Decimal, valid),
        *[None] * len(invalid),
    ]


def test_csv_fields_matches_stdlib_and_rejects_malformed_lines(spark):
    lines = [
        "".join(c)
        for size in range(1, 8)
        for c in itertools.product('a,"', repeat=size)
    ]
    field_pattern = '(?:"(?:[^"]|"")*"|[^,"]*)'
    for line, fields in zip(
        lines, apply_column_function(spark, parsing.csv_fields, lines)
    ):
        if re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line):
            assert fields == [*next(csv.reader([line])), ""]
        else:
            assert fields[-1] != "", line


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    [fields] = apply_column_function(
        spark, parsing.csv_fields, ['"' + 'a,""' * 200_000 + '",b']
    )
    assert fields == ['a,"' * 200_000, "b", ""]


def test_ratio_rounds_exactly_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [(201, 200), (-201, 200), (201, -200), (1, 3), (0, 7), (10**17 + 1, 10**9)]
    pairs += [
        (rng.randint(-9_999, 9_999), rng.choice([8, 40, 200, 333])) for _ in range(500)
    ]

    def expected_ratio(numerator, denominator):
        hundredths = math.floor(
            abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2)
        )
        return math.copysign(hundredths, numerator * denominator) / 100

    assert apply_column_function(spark, exact.ratio, *zip(*pairs)) == [
        expected_ratio(*pair) for pair in pairs
    ]


def test_division_by_zero_returns_null(spark):
    assert apply_column_function(spark, exact.percent, [1, 0, 1], [0, 0, 8]) == [
        None,
        None,
        12.5,
    ]


def test_sortable_ratio_orders_values_beyond_double_precision(spark):
    large = 10**11
    assert (large - 1) / large == large / (large + 1)
    lower, higher = apply_column_function(
        spark, exact.sortable_ratio, [large - 1, large], [large, large + 1]
    )
    assert lower < higher


def test_equal_ratios_have_same_sort_key(spark):
    assert (
        len(
            set(
                apply_column_function(
                    spark, exact.sortable_ratio, [-7, -14, -700], [3, 6, 300]
                )
            )
        )
        == 1
    )


def test_unknown_claim_types_use_default_sla_threshold(spark):
    thresholds = {
        "Emergency": 10,
        "Pharmacy": 15,
        "Inpatient": 20,
        "emergency": 30,
        None: 30,
    }
    rows = [{"claim_type": claim_type} for claim_type in thresholds]
    assert compute_feature(spark, "sla_threshold", rows) == list(thresholds.values())


def test_sla_breach_requires_decision_after_threshold(spark):
    rows = [
        {"claim_type": "Emergency", **decided_after(days)}
        for days in (10, 11, None, -490)
    ]
    assert compute_feature(spark, "sla_breach", rows) == [0, 1, 0, 0]


def test_risk_tiers_include_their_upper_bound(spark):
    tiers = {
        "0": None,
        "0.01": "Low",
        "1000": "Low",
        "1000.01": "Medium",
        "5000": "Medium",
        "25000": "High",
        "25000.01": "Critical",
    }
    rows = [{"claim_amount": amount} for amount in tiers]
    assert compute_feature(spark, "claim_risk_tier", rows) == list(tiers.values())


def test_age_buckets_include_their_upper_bound(spark):
    buckets = {
        -1: None,
        0: "0-15d",
        15: "0-15d",
        16: "16-30d",
        45: "31-45d",
        46: "45d+",
    }
    rows = [{"submission_date": AS_OF - timedelta(age)} for age in buckets]
    assert compute_feature(spark, "pending_age_bucket", rows) == list(buckets.values())


@pytest.mark.parametrize(
    ("billed", "approved", "share"),
    [
        ("200", "199.99", Decimal("0.01")),
        ("200", "200.01", Decimal("-0.01")),
        ("0.01", "9999999999.99", Decimal("-99999999999800")),
        ("0", "5", None),
        ("-10", "5", None),
    ],
)
def test_payment_gap_pct_requires_positive_claim_amount(spark, billed, approved, share):
    row = {"claim_amount": billed, "approved_amount": approved}
    assert compute_feature(spark, "payment_gap_pct", [row]) == [share]


def test_dedup_hash_uses_null_placeholder_and_two_decimal_amount(spark):
    expected = hashlib.md5(b"P0|<null>|2024-03-01|100.00").hexdigest()
    assert compute_feature(spark, "dedup_hash", [{"provider_id": None}]) == [expected]
