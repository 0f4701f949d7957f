"""Tests for table storage, the audit log, and CSV reads and writes."""

import csv
import gzip
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, md5, raise_error

from claimloom.operators.cleaning import clean_claims
from claimloom.queries.cleaning_sql import CLEAN_CLAIMS
from claimloom.queries.loads import append_audit_log
from claimloom.schemas import RECORD_FIELDS
from claimloom.session import materialise, overridden
from claimloom.sources import deliveries, files, headers, tables
from claimloom.sources.audit_log import AuditLog, build_load_entry
from claimloom.sources.inputs import read_input
from claimloom.sources.tables import KeyedTable, Table
from tests.support import (
    Stopped,
    claims,
    feed,
    make_dataframe,
    collect_by_key,
    run_sql,
    stop,
    values,
)

HEADER = ",".join(RECORD_FIELDS)


def record(claim_id):
    return claim_id + "," * (len(RECORD_FIELDS) - 1)


def make_status_df(spark, status_by_claim):
    rows = (
        {"claim_id": claim_id, "status": status}
        for claim_id, status in status_by_claim.items()
    )
    return claims(spark, *rows).select("status", "claim_id")


def read_statuses(table):
    return collect_by_key(table.read(), "claim_id", "status")


def test_reading_missing_table_raises(spark, location):
    with pytest.raises(FileNotFoundError):
        Table(spark, location).read()


def test_failed_write_leaves_table_unchanged(spark, location):
    Table(spark, location).replace(spark.range(2))
    failing_df = spark.range(9).withColumn("id", raise_error("disk full").cast("long"))
    with pytest.raises(PySparkException, match="disk full"):
        Table(spark, location).replace(failing_df)
    assert sorted(values(Table(spark, location).read(), "id")) == [0, 1]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, location):
    table = Table(spark, location)
    old_df = table.replace(spark.range(1))
    old_paths = table.paths
    new_df = table.replace(old_df.withColumn("id", col("id") + 5))
    assert (values(old_df, "id"), values(new_df, "id")) == ([0], [5])
    assert table.unused_folders() == old_paths


def test_stale_writer_fails_on_commit_conflict(spark, location):
    first_writer = Table(spark, location)
    second_writer = Table(spark, location)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(7))
    assert Table(spark, location).read().count() == 1


def test_partitions_are_replaced_by_value_and_compacted(spark, location):
    table = Table(spark, location, partition_by="status")
    table.replace(make_status_df(spark, {1: "a=b/c", 2: "007", 3: None, 4: "emptied"}))
    table.replace_partitions(
        make_status_df(spark, {5: "a=b/c"}), {"a=b/c", "emptied"}.__contains__
    )
    table.append(make_status_df(spark, {6: "007"}), batch_id=3)
    table.compact()
    assert read_statuses(table) == {2: "007", 3: None, 5: "a=b/c", 6: "007"}
    assert (len(table.folders), table.notes) == (3, {"batch_id": 3})


def test_upserts_keep_latest_row_per_key_across_compaction(
    spark, location, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_AFTER", 2)
    expected = {}
    for updates in (
        {1: "a", None: "b"},
        {1: "c", 2: "d"},
        {None: "e"},
        {2: None},
        {1: "f"},
    ):
        table = KeyedTable(spark, location, ["claim_id"])
        table.upsert(make_status_df(spark, updates))
        expected |= updates
        assert read_statuses(table) == expected
        assert collect_by_key(table.last_upsert(), "claim_id", "status") == updates


def test_appends_are_compacted_by_size_only_in_fragmented_partitions(
    spark, location, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_AFTER", 2)
    table = Table(spark, location, partition_by="status")
    table.append(make_status_df(spark, {0: "quiet"}))
    (cold_partition_dir,) = table.folders
    for claim_id in range(1, 10):
        table.append(make_status_df(spark, {claim_id: "busy"}))
    assert read_statuses(table) == {0: "quiet"} | dict.fromkeys(range(1, 10), "busy")
    assert [table.read_folders([folder]).count() for folder in table.folders] == [
        1,
        8,
        1,
    ]
    assert table.folders[0] == cold_partition_dir


def test_interrupted_json_write_preserves_previous_content(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "report.json")
    for content in ("first", "second"):
        files.write_json(spark, path, content)
    monkeypatch.setattr(files, "put_in_place", stop)
    with pytest.raises(Stopped):
        files.write_json(spark, path, "third")
    assert files.read_json(spark, path) == "second"


def test_audit_log_assigns_sequential_ids_without_rewriting_files(spark, location):
    log = AuditLog(spark, location)
    log.append(build_load_entry(10))
    original_contents = {
        path: path.read_bytes() for path in Path(location).glob("*.parquet")
    }
    log.append(build_load_entry(20), build_load_entry(30))
    assert collect_by_key(log.read(), "log_id", "record_count") == {1: 10, 2: 20, 3: 30}
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_load_entry_is_appended_to_existing_audit_log(spark, awkward_dir):
    history = sorted(values(read_input(spark, awkward_dir, "claim_audit_log")))
    *prior_entries, (*entry, message, _) = sorted(
        values(append_audit_log(spark, awkward_dir))
    )
    loaded_count = run_sql(CLEAN_CLAIMS, awkward_dir).num_rows
    assert prior_entries == history
    assert entry == [
        history[-1][0] + 1,
        "LOAD",
        "claims_clean",
        loaded_count,
        "SUCCESS",
    ]
    assert datetime.fromisoformat(message.removeprefix("ETL run at "))


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    claim_ids = [f"C{n}" for n in range(300)]
    (tmp_path / "a.csv").write_text(
        "\r\n".join([HEADER, *map(record, claim_ids[:200]), "", "cut,off"])
    )
    csv_text = "\n".join([HEADER, *map(record, claim_ids[200:])])
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = deliveries.read_deliveries(spark, str(tmp_path))
    assert (
        values(deliveries.accepted_records(lines_df).orderBy("ingest_seq"), "claim_id")
        == claim_ids
    )
    malformed_line = ("a.csv", f"file:{tmp_path}/a.csv", 203, "cut,off")
    assert values(deliveries.rejected_lines(lines_df)) == [malformed_line]


def test_large_delivery_is_written_in_parts_and_read_as_one_file(spark, location):
    claim_ids = [f"C{n}" for n in range(60)]
    lines = [
        {"line_id": -n, "file_name": "long.csv", "line_no": n, "line_text": text}
        for n, text in enumerate([HEADER, *map(record, claim_ids)], 1)
    ]
    deliveries.write_deliveries(
        make_dataframe(spark, "claim_file_lines", lines), location, lines_per_file=5
    )
    lines_df = deliveries.read_deliveries(spark, location).orderBy("ingest_seq")
    assert len(list(Path(location).rglob("*.txt"))) > 10
    assert values(lines_df, "file_name", "claim_id") == [
        ("long.csv", claim_id) for claim_id in claim_ids
    ]


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    required_cols = "claim_id,patient_id,service_date,submission_date,decision_date"
    extra_cols = "".join(f"extra_{n}," for n in range(40))
    wide_row = "," * 40 + 'B,P,1.3.24,,," two\n""lines"", "'
    contents = {
        "a.csv": f"\ufeffapproved_amount,claim_amount,{required_cols}\r\n80,100,A,P,2024-03-01,,\r\n",
        "b.csv": f"{extra_cols}{required_cols},diagnosis\n{wide_row}\ncut,off",
        "c.csv": "claim_id,Patient_Id,service_date,submission_date\nC,P,,\n",
        "d.csv": f"{required_cols}\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    result = headers.read_by_header(spark, str(tmp_path))

    accepted_df = deliveries.accepted_records(result.lines).orderBy("ingest_seq")
    columns = "claim_id", "service_date", "claim_amount", "approved_amount", "diagnosis"
    assert values(accepted_df, *columns) == [
        ("A", date(2024, 3, 1), 100, 80, None),
        ("B", None, None, None, ' two\n"lines", '),
    ]
    rejected_df = deliveries.rejected_lines(result.lines)
    assert values(rejected_df, "file_name", "line_no", "rejected_line") == [
        ("b.csv", 3, "cut,off")
    ]
    assert collect_by_key(result.unusable_files, "file_name", "missing_columns") == {
        "c.csv": ["patient_id", "decision_date"]
    }


def test_table_compresses_hex_digests(spark, location):
    digests = spark.range(0, 20_000, 1, 1).select(
        md5(col("id").cast("string")).alias("digest")
    )
    assert values(Table(spark, location).replace(digests), "digest") == values(
        digests, "digest"
    )
    assert (
        0
        < sum(path.stat().st_size for path in Path(location).rglob("*.parquet"))
        < 20_000 * 22
    )
