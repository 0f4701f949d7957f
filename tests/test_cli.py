"""End-to-end tests that run the CLI commands in sequence, as a user would."""

import csv
import json
import shutil
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimloom.cli import main
from claimloom.plans.analysis import DASHBOARD_TABLES, EXPORTS
from claimloom.queries import analysis_sql, loads_sql, publishing_sql, warehouse_sql
from claimloom.schemas import RECORD_FIELDS
from claimloom.sources.store import ClaimStore
from claimloom.sources.tables import Table
from claimloom.streaming.intake import DeliveryIntake
from tests.support import AS_OF, DEFAULT_CLAIM, assert_same_rows, feed, run_sql, values

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


def read_export(export_dir):
    rows = []
    for path in sorted(Path(export_dir).rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def plain(row):
    """Return the row's values as CSV strings with normalised number formatting."""

    def normalise_number(value):
        with suppress(ValueError):
            return repr(float(value) + 0)
        return value

    return tuple(
        normalise_number("" if value is None else str(value)) for value in row.values()
    )


def write_source_files(source_dir):
    claim = DEFAULT_CLAIM | {"claim_id": "C1"}
    line = ",".join(str(claim.get(name, "")) for name in RECORD_FIELDS)
    source_dir.mkdir(parents=True)
    (source_dir / "monday.csv").write_text(
        f"{','.join(RECORD_FIELDS)}\n{line}\n{line}\nbroken\n"
    )


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    location = tmp_path_factory.mktemp("store")
    run("load", f"{awkward_dir}/raw_claims.parquet", location, "--as-of", AS_OF)
    return location


@pytest.fixture(scope="module")
def star(store, tmp_path_factory):
    location = tmp_path_factory.mktemp("star")
    run("build-warehouse", store, location)
    return location


@pytest.fixture(scope="module")
def inbox(data_root, tmp_path_factory):
    inbox_dir = tmp_path_factory.mktemp("inbox")
    sample_dir = data_root / "sf0.001"
    for streaming_table in ("raw_claims", "claims", "claim_errors", "claim_changes"):
        (inbox_dir / streaming_table).mkdir()
        shutil.copy(
            sample_dir / f"{streaming_table}.parquet", inbox_dir / streaming_table
        )
    for static_table in ("claims", "providers"):
        shutil.copy(sample_dir / f"{static_table}.parquet", inbox_dir)
    return inbox_dir


def test_rerunning_analysis_overwrites_sorted_exports(
    spark, store, awkward_dir, tmp_path
):
    export_dir = tmp_path / "exports"
    small_feed_dir = tmp_path / "feed"
    run("analyse", store, export_dir)
    for name in DASHBOARD_TABLES:
        expected = run_sql(getattr(analysis_sql, name.upper()), awkward_dir)
        assert_same_rows(
            Table(spark, f"{export_dir}/dashboard/{name}").read().toArrow(), expected
        )
    for name in EXPORTS.keys() - {"pbi_master_claims"}:
        expected = run_sql(
            getattr(analysis_sql, name.removeprefix("pbi_").upper()), awkward_dir
        )
        exported = read_export(export_dir / name)
        assert all(list(row) == expected.column_names for row in exported)
        assert Counter(map(plain, exported)) == Counter(
            map(plain, expected.to_pylist())
        ), name
    months = [row["year_month"] for row in read_export(export_dir / "pbi_denial_trend")]
    assert months == sorted(months)

    feed(spark, {}, {"status": "Denied"}).write.parquet(str(small_feed_dir))
    run("refresh-exports", small_feed_dir, export_dir, "--as-of", AS_OF)
    row_counts = dict.fromkeys(EXPORTS, 1) | {
        "pbi_master_claims": 2,
        "pbi_tat_matrix": 2,
    }
    row_counts |= {
        "pbi_errors_by_provider": 0,
        "pbi_financial_leakage": 0,
        "pbi_pending_risk": 0,
    }
    assert {name: len(read_export(export_dir / name)) for name in EXPORTS} == row_counts
    assert {
        n: spark.read.csv(str(export_dir / n), header=True).count() for n in EXPORTS
    } == row_counts


def test_warehouse_supports_check_report_and_sql_commands(
    spark, star, awkward_dir, tmp_path, capsys
):
    fact_count = run_sql(publishing_sql.BUILD_STAR_SCHEMA, awkward_dir).num_rows

    run("check-warehouse", star, tmp_path / "checks")
    assert set(
        values(Table(spark, f"{tmp_path}/checks/unique_keys").read(), "status")
    ) == {"PASS"}

    run("report", star, tmp_path / "reports", "--as-of", AS_OF)
    status_df = Table(spark, f"{tmp_path}/reports/status_distribution").read()
    assert sum(values(status_df, "total_claims")) == fact_count

    capsys.readouterr()
    run("sql", star, "SELECT total_claims FROM vw_executive_kpis")
    assert f"|{fact_count} " in capsys.readouterr().out


def test_publishes_warehouse_with_string_ids(spark, star, location):
    run("publish", star, "star", location)
    fact_count = Table(spark, f"{star}/claims").read().count()
    assert (
        spark.newSession().table("star.vw_executive_kpis").first().total_claims
        == fact_count
    )


def test_merge_changes_is_idempotent(awkward_dir, location, tmp_path):
    for _ in range(2):
        run(
            "merge-changes",
            awkward_dir,
            f"{awkward_dir}/claim_changes.parquet",
            location,
        )
    output_dir = tmp_path / "claims"
    run(
        "sql",
        awkward_dir,
        "SELECT * FROM claims",
        "--merged",
        location,
        "--save-to",
        output_dir,
    )
    merged = pq.read_table(output_dir).drop_columns("created_at")
    assert_same_rows(merged, run_sql(loads_sql.MERGE_CLAIM_CHANGES, awkward_dir))


def test_models_run_on_warehouse_with_string_ids(spark, star, location):
    run("forecast", "turnaround", star, location, "2024-07-01")
    run("segment-providers", star, location)
    run("score-billing", star, location)
    for name in ("predictions", "members", "findings"):
        assert not Table(spark, f"{location}/{name}").read().isEmpty()


@pytest.mark.parametrize("name", ["sla_breaches", "pending_bottlenecks"])
def test_saves_named_query_result(awkward_dir, location, name):
    run("query", name, awkward_dir, "--as-of", AS_OF, "--save-to", location)
    expected = run_sql(getattr(warehouse_sql, name.upper()), awkward_dir)
    assert_same_rows(pq.read_table(location), expected)


@pytest.mark.parametrize("options", [[], ["--by-header"]])
def test_loads_csv_directory(spark, tmp_path, location, capsys, options):
    source_dir = tmp_path / "deliveries"
    write_source_files(source_dir)
    run("load-csv", source_dir, location, "--as-of", AS_OF, *options)
    report = json.loads(capsys.readouterr().out)
    assert (report["pipeline_status"], report["transformation"]["total_rows_out"]) == (
        "SUCCESS",
        1,
    )
    rejected_df = ClaimStore(spark, location).rejected_lines.read()
    assert values(rejected_df) == [
        ("monday.csv", f"file:{source_dir}/monday.csv", 4, "broken")
    ]


def test_csv_ingestion_assigns_ingest_seq_in_arrival_order(
    spark, tmp_path, location, capsys
):
    source_dir = tmp_path / "deliveries"
    write_source_files(source_dir)
    (source_dir / "tuesday.csv").write_text("claim_id\nC2\n")
    run("take-in-csv", source_dir, location)
    ingested_df = (
        ClaimStore(spark, location).delivered_claims.read().orderBy("ingest_seq")
    )
    assert values(ingested_df, "ingest_seq", "source_name") == [
        (2, "monday.csv"),
        (3, "monday.csv"),
    ]
    assert "tuesday.csv" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, tmp_path, location):
    write_source_files(tmp_path / "inbox" / "deliveries")
    run("stream", "deliveries", tmp_path / "inbox", location)
    assert values(DeliveryIntake(spark, location).receipts()) == [
        ("monday.csv", 2, 1, 0, 200)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("ingest", "accepted_claims"),
        ("deduplicate", "latest_bills"),
        ("quality", "daily_quality"),
        ("payer-kpis", "payer_sums"),
        ("tickets", "early_tickets"),
        ("sla-alerts", "sla_alerts"),
    ],
)
def test_each_streaming_job_reads_inputs_from_inbox(spark, inbox, location, job, table):
    run("stream", job, inbox, location)
    assert not Table(spark, f"{location}/{table}").read().isEmpty()


@pytest.mark.parametrize(
    "words",
    [
        [],
        ["load", "feed", "store", "--as-of", "yesterday"],
        ["query", "unheard_of", "tables"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(words, capsys):
    with pytest.raises(SystemExit):
        run(*words)
    assert "usage: claimloom" in capsys.readouterr().err
