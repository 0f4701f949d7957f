"""Tests for claim cleaning, using cases small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from claimloom.operators import accounting, cleaning, duplicates, repeats
from claimloom.schemas import CLEAN_CLAIMS, RECORD_FIELDS
from claimloom.sources.inputs import extract_dataframe
from tests.support import AS_OF, feed, collect_by_key, values


def make_specialty_claims(specialty, *amounts):
    return [
        {"provider_specialty": specialty, "claim_amount": amount} for amount in amounts
    ]


def test_drop_null_ids_keeps_empty_strings(spark):
    raw_df = feed(spark, {"claim_id": ""}, {"claim_id": None}, {"patient_id": None})
    assert values(cleaning.drop_null_ids(raw_df), "ingest_seq") == [0]


def test_imputes_null_amounts_with_specialty_or_overall_median(spark):
    raw_df = feed(
        spark,
        *make_specialty_claims("A", 100, 300, None),
        *make_specialty_claims("B", None),
        *make_specialty_claims(None, 1100, None),
    )
    imputed = collect_by_key(
        cleaning.impute_amounts(raw_df), "ingest_seq", "claim_amount"
    )
    assert imputed == {0: 100, 1: 300, 2: 200, 3: None, 4: 1100, 5: 300}


def test_median_includes_records_dropped_by_later_steps(spark):
    raw_df = feed(
        spark,
        {"claim_amount": None},
        {"claim_amount": 10},
        {"claim_amount": 50, "submission_date": "2030-01-01"},
        {"claim_amount": 9_000, "claim_id": None},
    )
    assert collect_by_key(
        cleaning.clean_claims(raw_df, AS_OF), "ingest_seq", "claim_amount"
    ) == {0: 30, 1: 10}


@pytest.mark.parametrize("parsed", [False, True])
def test_drops_only_future_or_pre_service_submissions(spark, parsed):
    days = [
        "junk",
        "2099-02-30",
        AS_OF,
        "2024-03-01",
        AS_OF + timedelta(1),
        "2024-02-29",
    ]
    raw_df = feed(spark, *({"submission_date": day} for day in days))
    valid_df = cleaning.standardise_dates(
        cleaning.coerce_dates(raw_df) if parsed else raw_df, AS_OF
    )
    assert values(valid_df, "submission_date") == [None, None, AS_OF, date(2024, 3, 1)]


def test_coerce_dates_accepts_custom_format(spark):
    raw_df = feed(
        spark, *({"service_date": day} for day in ("02/29/2024", "02/30/2024", "junk"))
    )
    parsed_df = cleaning.coerce_dates(raw_df, "MM/dd/yyyy")
    assert values(parsed_df, "service_date") == [date(2024, 2, 29), None, None]


def test_malformed_codes_are_replaced_and_flagged(spark):
    valid = ["I21", "S72.001", "Z99.999"]
    invalid = ["i21.0", "I21.", "S72.001A", "I21\n", "", None]
    flagged_df = cleaning.flag_invalid_codes(
        feed(spark, *({"icd10_code": c} for c in valid + invalid))
    )
    expected = [(code, 0) for code in valid] + [("Z99.999", 1)] * len(invalid)
    assert values(flagged_df, "icd10_code", "icd10_flag") == expected


def test_deduplication_keeps_latest_record_across_partitions(spark):
    duplicate_rows = [
        {"ingest_seq": n, "patient_id": "P", "provider_id": None} for n in (4, 9, 2)
    ]
    clean_df = cleaning.clean_claims(feed(spark, *duplicate_rows).repartition(3), AS_OF)
    assert values(clean_df, "ingest_seq") == [9]


def test_shuffling_only_duplicates_gives_same_result_with_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "BLOCK_BITS", 0)
    resubmitted = [
        {"patient_id": f"R{n % 300}", "provider_id": None} for n in range(700)
    ]
    invalid_dates = [{"patient_id": "U", "service_date": day} for day in ("junk", None)]
    imputed = [{"patient_id": "I"}, {"patient_id": "I", "claim_amount": None}]
    raw_df = feed(
        spark, *resubmitted, *invalid_dates, *imputed, *[{}] * 200
    ).repartition(3)
    clean_df = cleaning.clean_claims(
        raw_df, AS_OF, gather_months=True, move_only_repeats=True
    )
    assert clean_df.schema.simpleString() == CLEAN_CLAIMS.simpleString()
    rows = sorted(values(clean_df))
    assert len(rows) == 502
    assert rows == sorted(values(cleaning.clean_claims(raw_df, AS_OF)))


def test_deduplication_keeps_distinct_claims_on_hash_collision(spark):
    ids = [
        {"patient_id": "a|b", "provider_id": "c"},
        {"patient_id": "a", "provider_id": "b|c"},
    ]
    dedup_hashes = values(cleaning.clean_claims(feed(spark, *ids), AS_OF), "dedup_hash")
    assert len(dedup_hashes) == 2
    assert len(set(dedup_hashes)) == 1


@pytest.mark.parametrize(
    "options", [{}, {"gather_months": True}, {"approximate": True}]
)
def test_clean_claims_matches_declared_schema(spark, options):
    clean_df = cleaning.clean_claims(feed(spark, {}), AS_OF, **options)
    assert clean_df.schema.simpleString() == CLEAN_CLAIMS.simpleString()


def test_rejected_records_are_attributed_to_first_failing_step(spark):
    future_dates = {"submission_date": "2030-01-01", "service_date": "2031-01-01"}
    raw_df = feed(
        spark,
        {**future_dates, "claim_id": None},
        future_dates,
        {"submission_date": "2020-01-01"},
        {"patient_id": "P", "claim_amount": None, "icd10_code": "bad"},
        {"patient_id": "P"},
    )
    steps = collect_by_key(
        accounting.rejected_claims(raw_df, AS_OF), "ingest_seq", "step"
    )
    assert steps == dict(enumerate(accounting.STEP_NOTES))

    report_df = accounting.transform_report(
        raw_df, cleaning.clean_claims(raw_df, AS_OF), AS_OF
    )
    assert values(report_df, "rows_before", "rows_after") == [
        (5, 4),
        (4, 3),
        (3, 2),
        (2, 1),
    ]
    assert set(values(report_df, "rows_dropped", "rows_corrected")) == {(4, 2)}


def test_distinguishes_resubmissions_from_double_billing(spark):
    raw_df = feed(
        spark, *({"patient_id": "P", "claim_id": claim_id} for claim_id in "ABB"), {}
    )
    duplicates_df = duplicates.duplicate_claims(raw_df, AS_OF)
    actual = collect_by_key(
        duplicates_df, "ingest_seq", "kept_ingest_seq", "same_claim_id", "group_size"
    )
    assert actual == {0: (2, False, 3), 1: (2, True, 3)}


def test_clusters_link_by_claim_id_or_amount_ignoring_blanks(spark):
    versions = [("A", 10), ("B", 10), ("B", 20), ("C", 20), ("", 30), ("", 40)]
    versions += [("D", None), ("E", None)]
    rows = [
        {"patient_id": "P", "claim_id": claim_id, "claim_amount": amount}
        for claim_id, amount in versions
    ]
    clusters_df = duplicates.duplicate_clusters(feed(spark, *rows))
    actual = collect_by_key(
        clusters_df, "ingest_seq", "cluster_id", "distinct_claim_ids", "is_latest"
    )
    assert actual == {n: (0, 3, n == 3) for n in range(4)}


def test_extract_dataframe_coerces_types_and_preserves_row_order(spark):
    columns = dict.fromkeys(RECORD_FIELDS, ("x", "x")) | {
        "claim_id": [7, 8],
        "claim_amount": [float("nan"), 12.5],
        "service_date": [datetime(2024, 3, 1, 23, 59), None],
    }
    raw_df = extract_dataframe(
        spark.createDataFrame(pa.table(columns)), "sheet"
    ).orderBy("ingest_seq")
    assert values(
        raw_df, "claim_id", "claim_amount", "service_date", "source_name"
    ) == [
        ("7", None, date(2024, 3, 1), "sheet"),
        ("8", Decimal("12.50"), None, "sheet"),
    ]
