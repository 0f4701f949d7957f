"""Tests for batch job outputs, including failure recovery and idempotent reruns."""

import json
import logging
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimloom.operators.cleaning import clean_claims
from claimloom.operators.quality import error_flags
from claimloom.operators.star import star_schema
from claimloom.plans import etl, incremental, warehouse
from claimloom.plans.publication import PublishedWarehouse
from claimloom.session import materialise
from claimloom.sources import files
from claimloom.sources.inputs import WAREHOUSE_TABLES, read_inputs
from claimloom.sources.store import ClaimStore
from tests.support import (
    AS_OF,
    Stopped,
    changes,
    claims,
    decided_after,
    feed,
    make_dataframe,
    collect_by_key,
    measure_shuffle_bytes,
    stop,
    values,
)


def make_claim_for_month(month, ingest_seq, **overrides):
    day = f"2024-{month:02}-01"
    return {
        "service_date": day,
        "submission_date": day,
        "ingest_seq": ingest_seq,
        **overrides,
    }


def read_loaded_ingest_seqs(spark, location):
    return sorted(values(ClaimStore(spark, location).clean.read(), "ingest_seq"))


def read_log_entries(audit_log):
    return values(audit_log.read().orderBy("log_id"), "operation", "record_count")


def get_row_counts_by_source(report):
    paths = Path(report["extraction"]["sources_location"]).glob("*.json")
    sources = (
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    )
    return {source["source_name"]: source["rows_extracted"] for source in sources}


def test_failed_rule_warns_without_blocking_load(spark, location, caplog):
    raw_df = feed(
        spark, {"status": "Lost", "source_name": "fax"}, {"claim_id": None}, {}
    )
    with caplog.at_level(logging.WARNING):
        etl.run_etl(raw_df, location, AS_OF)
    report = json.loads(Path(ClaimStore(spark, location).report_path).read_text())

    assert read_loaded_ingest_seqs(spark, location) == [0, 2]
    assert "valid_status_values" in caplog.text
    assert report["pipeline_status"] == "SUCCESS_WITH_WARNINGS"
    assert [rule["detail"] for rule in report["validation"]["failed"]] == ["Invalid: 1"]
    assert [step["rows_affected"] for step in report["transformation"]["steps"]] == [
        1,
        0,
        0,
        0,
    ]
    assert get_row_counts_by_source(report) == {"portal": 2, "fax": 1}


def test_audit_report_references_all_sources_without_truncation(spark, location):
    raw_df = feed(spark, *({"source_name": f"{n}.csv"} for n in range(130)))
    report = etl.run_etl(raw_df, location, AS_OF)
    assert report["extraction"]["total_sources"] == 130
    assert get_row_counts_by_source(report) == {f"{n}.csv": 1 for n in range(130)}


def test_interrupted_load_writes_no_audit_entry_and_can_be_retried(spark, location):
    raw_df = feed(spark, {}, {})
    audit_log = ClaimStore(spark, location).audit_log
    with pytest.raises(Stopped):
        etl.run_etl(raw_df, location, AS_OF, on_written=stop)
    assert read_log_entries(audit_log) == []

    assert etl.run_etl(raw_df, location, AS_OF)["pipeline_status"] == "SUCCESS"
    assert (read_loaded_ingest_seqs(spark, location), read_log_entries(audit_log)) == (
        [0, 1],
        [("LOAD", 2)],
    )


def test_merge_rewrites_only_partitions_with_superseded_rows(
    spark, location, monkeypatch
):
    first_batch_df = feed(
        spark,
        make_claim_for_month(1, 10),
        make_claim_for_month(2, 11),
        make_claim_for_month(2, 12),
    )
    second_batch_df = feed(
        spark,
        make_claim_for_month(1, 5),
        make_claim_for_month(2, 20),
        make_claim_for_month(3, 21),
    )
    incremental.merge_batch(first_batch_df, location, AS_OF, 1)
    january_dir, february_dir = ClaimStore(spark, location).clean.folders

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "publish_json", stop)
        incremental.merge_batch(second_batch_df, location, AS_OF, 2)
    assert read_loaded_ingest_seqs(spark, location) == [10, 11, 12]

    for _ in range(2):
        incremental.merge_batch(second_batch_df, location, AS_OF, 2)
    store = ClaimStore(spark, location)
    assert read_loaded_ingest_seqs(spark, location) == [10, 12, 20, 21]
    assert {january_dir, february_dir} & set(store.clean.folders) == {january_dir}
    assert read_log_entries(store.audit_log) == [
        ("MERGE", 3),
        ("MERGE", 2),
        ("MERGE", 0),
    ]


def test_refresh_preserves_historical_files_and_can_clear_a_partition(spark, location):
    undated_row = {"service_date": None, "ingest_seq": 4}
    initial_df = feed(
        spark,
        make_claim_for_month(1, 1),
        make_claim_for_month(2, 2),
        make_claim_for_month(3, 3),
        undated_row,
    )
    table = ClaimStore(spark, location).clean
    table.replace(clean_claims(initial_df, AS_OF))
    incremental.refresh_months(
        feed(spark, make_claim_for_month(1, 7), make_claim_for_month(2, 8)),
        location,
        AS_OF,
        "2024-02",
    )

    store = ClaimStore(spark, location)
    assert read_loaded_ingest_seqs(spark, location) == [1, 4, 8]
    assert len(set(table.folders) & set(store.clean.folders)) == 2
    assert read_log_entries(store.audit_log) == [("REFRESH", 1)]


def test_correction_merged_after_full_load_clears_error_flag(spark, location):
    etl.run_etl(
        feed(spark, {"icd10_code": "bad"}, {"icd10_code": "bad"}), location, AS_OF
    )
    incremental.merge_batch(feed(spark, {"ingest_seq": 2}), location, AS_OF, 1)
    store = ClaimStore(spark, location)
    assert collect_by_key(store.clean.read(), "ingest_seq", "batch_no") == {
        1: None,
        2: 1,
    }
    assert values(store.error_flags.read(), "ingest_seq") == [1]


def test_error_flags_are_rewritten_only_for_changed_partitions(
    spark, location, monkeypatch
):
    invalid_code = {"icd10_code": "bad"}
    etl.run_etl(
        feed(
            spark,
            make_claim_for_month(1, 1, **invalid_code),
            make_claim_for_month(2, 2, **invalid_code),
        ),
        location,
        AS_OF,
    )
    january_dir, february_dir = ClaimStore(spark, location).error_flags.folders
    batch_df = feed(spark, make_claim_for_month(2, 3, **invalid_code))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(incremental, "update_error_flags", stop)
        incremental.merge_batch(batch_df, location, AS_OF, 1)

    incremental.merge_batch(batch_df, location, AS_OF, 1)
    store = ClaimStore(spark, location)
    assert {january_dir, february_dir} & set(store.error_flags.folders) == {january_dir}
    recomputed = sorted(values(error_flags(store.clean.read(), "year_month")))
    assert (
        sorted(values(store.error_flags.read())) == recomputed and len(recomputed) == 3
    )

    paths_before_rerun = set(Path(store.error_flags.location).rglob("*"))
    incremental.merge_batch(batch_df, location, AS_OF, 1)
    assert set(Path(store.error_flags.location).rglob("*")) == paths_before_rerun


def test_maintenance_compacts_partitions_and_lists_unused_directories(spark, location):
    for _ in range(2):
        etl.run_etl(
            feed(spark, make_claim_for_month(1, 1), make_claim_for_month(2, 2)),
            location,
            AS_OF,
        )
    incremental.merge_batch(feed(spark, make_claim_for_month(2, 3)), location, AS_OF, 1)
    unused_dirs = set(map(Path, incremental.run_table_maintenance(spark, location)))

    data_files = Path(location, "claims_clean").rglob("*.parquet")
    active_files = [path for path in data_files if path.parent not in unused_dirs]
    assert sorted(pq.read_metadata(path).num_rows for path in active_files) == [1, 2]
    assert read_loaded_ingest_seqs(spark, location) == [1, 2, 3]


def test_rejections_cascade_from_dimensions_to_claims_and_claim_errors(spark, location):
    base_provider = {"provider_name": "Clinic", "npi_number": "7"}
    rows_by_table = {
        "payers": [{"payer_id": 1, "payer_name": "Mutual"}],
        "patients": [{"patient_id": 1}],
        "diagnosis_codes": [{"code_id": n, "icd10_code": "I21.0"} for n in (1, 2)],
        "providers": [
            base_provider | {"provider_id": 0, "state": "too long"},
            base_provider | {"provider_id": 1},
            base_provider | {"provider_id": 2},
        ],
        "claim_errors": [
            {"error_id": n, "claim_id": c} for n, c in enumerate((0, 1, 9, None))
        ],
        "claim_audit_log": [],
    }
    tables = {
        name: make_dataframe(spark, name, rows) for name, rows in rows_by_table.items()
    }
    orphan_row = {"provider_id": 2, "payer_id": 9}
    incomplete_row = orphan_row | {"claim_amount": None}
    tables["claims"] = claims(spark, {}, {"provider_id": 2}, orphan_row, incomplete_row)
    loaded_tables = warehouse.load_warehouse(tables, location)

    assert sorted(values(loaded_tables["quarantine"].drop("record"))) == [
        ("claim_errors", 1, "refused_parent"),
        ("claim_errors", 2, "missing_parent"),
        ("claims", 1, "refused_parent"),
        ("claims", 2, "missing_parent"),
        ("claims", 3, "column_rule"),
        ("diagnosis_codes", 2, "repeated_key"),
        ("providers", 0, "column_rule"),
        ("providers", 2, "repeated_key"),
    ]
    assert '"state":"too long"' in "".join(
        values(loaded_tables["quarantine"], "record")
    )
    assert values(loaded_tables["claims"], "claim_id", "processing_days") == [(0, 5)]
    assert sorted(values(loaded_tables["claim_errors"], "error_id")) == [0, 3]


def test_published_tables_are_queryable_by_name_and_can_be_republished(
    spark, empty_dir, location
):
    tables = read_inputs(spark, empty_dir, *WAREHOUSE_TABLES) | {
        "claims": claims(spark, {}, {})
    }
    published = PublishedWarehouse(spark, "billing", location)

    def query_in_new_session():
        days_sql = (
            "SELECT sort_array(collect_list(processing_days)) FROM billing.claims"
        )
        statement = f"SELECT total_claims, ({days_sql}) FROM billing.vw_executive_kpis"
        return tuple(spark.newSession().sql(statement).first())

    published.publish(tables)
    deletion = {"claim_id": 1, "operation": "DELETE"}
    published.apply_changes(changes(spark, decided_after(9), deletion))
    published.apply_changes(changes(spark, {"claim_id": 1}))
    assert query_in_new_session() == (1, [9])
    published.publish(tables)
    assert query_in_new_session() == (2, [5, 5])


def test_cdc_merge_counts_quarantines_and_applies_changes_idempotently(spark, location):
    cdc_table = incremental.ClaimCdcTable(spark, location)
    cdc_table.adopt(claims(spark, {}, {}, {}))
    changes_df = changes(
        spark,
        {"claim_id": 0, "status": "Denied"},
        {"claim_id": 0, "claim_amount": None},
        {"claim_id": 1, "operation": "DELETE"},
        {"claim_id": 2, "operation": "MERGE"},
        {"claim_id": 8},
        {"claim_id": 9, "operation": "DELETE"},
    )
    cdc_table.merge(changes_df.union(changes_df))
    cdc_table.merge(changes_df.union(changes(spark, {"claim_id": 1, "change_id": -1})))

    assert collect_by_key(cdc_table.claims(), "claim_id", "last_change_id") == {
        0: 0,
        2: None,
        8: 4,
    }
    assert values(cdc_table.claims().dropna(subset=["created_at"]), "claim_id") == [8]
    assert cdc_table.states.history().count() == 3 + 4
    rejection_reasons = collect_by_key(
        cdc_table.refused_changes.read(), "change_id", "reason"
    )
    assert rejection_reasons == {1: "missing claim_amount", 3: "unknown operation"}
    assert [count for _, count in read_log_entries(cdc_table.audit_log)] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_star_schema_uses_latest_dimension_attributes(spark, location):
    raw_df = feed(
        spark,
        {"claim_id": "A"},
        {"claim_id": "A", "icd10_code": "bad"},
        {
            "claim_id": "A",
            "service_date": None,
            "provider_name": "Renamed",
            "icd10_code": "A01",
        },
    )
    clean_df = materialise(clean_claims(raw_df, AS_OF), "clean")
    for _ in range(2):
        built_tables = warehouse.build_star_schema(clean_df, location)
    star = warehouse.open_star_schema(spark, location)

    assert all(df.schema == star_schema(name) for name, df in star.items())
    assert values(star["claims"], "claim_id", "patient_id", "processing_days") == [
        ("A", "P1", 5)
    ]
    assert values(star["providers"], "provider_name") == ["Renamed"]
    assert collect_by_key(star["diagnosis_codes"], "code_id", "icd10_code") == {
        1: "A01",
        2: "I21.0",
    }
    assert values(built_tables["incomplete_claims"], "reason") == [
        "missing service_date"
    ]


def test_load_does_not_shuffle_non_duplicate_claims(spark, location):
    # Use long, random diagnosis strings that compress poorly.
    rows = [{"diagnosis": random.Random(n).randbytes(500).hex()} for n in range(2_000)]
    raw_df = feed(spark, *rows, {"patient_id": "resent"}, {"patient_id": "resent"})
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: etl.run_etl(raw_df, location, AS_OF)
    )
    assert read_loaded_ingest_seqs(spark, location) == [*range(2_000), 2_001]
    assert 0 < shuffle_bytes < sum(len(row["diagnosis"]) for row in rows) / 4
