"""The streaming jobs, fed out of order and crashed in the middle of a batch."""

import itertools
import os
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, pmod

from claimloom.queries import streams_sql
from claimloom.session import overridden
from claimloom.sources import files, tables
from claimloom.sources.deliveries import write_deliveries
from claimloom.sources.inputs import read_input
from claimloom.streaming.intake import (
    ClaimIntake,
    DailyQuality,
    DeliveryIntake,
    LatestBills,
)
from claimloom.streaming.payer_kpis import PayerKpis
from claimloom.streaming.runtime import read_inbox
from claimloom.streaming.sla_alerts import SlaAlerts
from claimloom.streaming.tickets import EarlyTickets
from tests.support import (
    AS_OF,
    SUBMITTED,
    Stopped,
    assert_same_rows,
    changes,
    claims,
    feed,
    make_dataframe,
    collect_by_key,
    run_sql,
    values,
)


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class CrashRecoveryHarness:
    """Delivers tables in two scrambled halves, and crashes a job once it has written the second."""

    def __init__(self, spark, data_dir, inbox, monkeypatch):
        self.spark = spark
        self.data_dir = data_dir
        self.inbox = inbox
        self.patch = monkeypatch

    def table(self, name):
        return read_input(self.spark, self.data_dir, name)

    def stream(self, name):
        if name == "claim_file_lines":
            return f"{self.inbox}/{name}"
        return read_inbox(self.spark, f"{self.inbox}/{name}", name)

    def run(self, new_job, *tables, **options):
        """Every start makes the job anew, so it knows only what it has stored."""

        def catch_up():
            new_job().start(*map(self.stream, tables), **options).awaitTermination()

        self._deliver(tables, half=0)
        catch_up()
        self._deliver(tables, half=1)
        self._crash_after_next_write()
        with pytest.raises(StreamingQueryException, match="Stopped"):
            catch_up()
        catch_up()
        return new_job()

    def check(self, result, sql):
        assert_same_rows(result.toArrow(), run_sql(sql, self.data_dir))

    def _deliver(self, tables, half):
        for name in tables:
            rows = self.table(name)
            folder = f"{self.inbox}/{name}"
            if name == "claim_file_lines":
                write_deliveries(rows.filter(length("file_name") % 2 == half), folder)
            else:
                rows = rows.filter(pmod(F.hash(rows.columns[0]), 2) == half)
                rows.write.parquet(folder, mode="append")

    def _crash_after_next_write(self):
        publish = files.publish_json
        writes = itertools.count()

        def publish_and_crash(*args):
            publish(*args)
            if next(writes) == 0:
                raise Stopped

        self.patch.setattr(files, "publish_json", publish_and_crash)


@pytest.fixture
def drill(spark, awkward_dir, tmp_path, monkeypatch):
    return CrashRecoveryHarness(spark, awkward_dir, tmp_path / "inbox", monkeypatch)


def test_intake_neither_loses_nor_doubles_records(spark, location, drill):
    job = drill.run(partial(ClaimIntake, spark, location, AS_OF), "raw_claims")
    drill.check(job.outcomes(), streams_sql.STREAM_INGEST_CLAIMS)


def test_each_delivery_is_taken_in_once(spark, location, drill):
    job = drill.run(
        partial(DeliveryIntake, spark, location), "claim_file_lines", line_ending="\n"
    )
    drill.check(job.receipts(), streams_sql.STREAM_CSV_DELIVERIES)


def test_a_delivery_with_an_old_timestamp_is_not_skipped(spark, location, tmp_path):
    inbox = tmp_path / "deliveries"
    inbox.mkdir()
    for name, modified in {
        "new.csv": 1_700_000_000,
        "restored.csv": 1_600_000_000,
    }.items():
        (inbox / name).write_text("header\nbroken\n")
        os.utime(inbox / name, (modified, modified))
        DeliveryIntake(spark, location).start(str(inbox)).awaitTermination()
    receipts = collect_by_key(
        DeliveryIntake(spark, location).receipts(), "file_name", "rejected_rows"
    )
    assert receipts == {"new.csv": 1, "restored.csv": 1}


def test_an_earlier_copy_that_arrives_later_is_counted_but_not_kept(
    spark, location, drill
):
    job = drill.run(partial(LatestBills, spark, location, AS_OF), "raw_claims")
    drill.check(job.bills.read(), streams_sql.STREAM_DEDUPLICATE)


def test_a_job_refuses_tables_whose_checkpoint_is_gone(spark, location, tmp_path):
    job = DailyQuality(spark, location)
    job.counts.upsert(spark.range(1), batch_id=7)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        job.start(read_inbox(spark, str(tmp_path), "raw_claims"))


def test_late_records_count_towards_their_day(spark, location, drill):
    job = drill.run(partial(DailyQuality, spark, location), "raw_claims")
    drill.check(job.counts.read(), streams_sql.STREAM_DAILY_QUALITY)


def test_payer_figures_ignore_outdated_changes(location, drill):
    job = drill.run(
        partial(PayerKpis, drill.table("claims"), location), "claim_changes"
    )
    drill.check(job.kpis(), streams_sql.STREAM_PAYER_KPIS)


def test_a_running_job_follows_a_claim_and_never_revives_it(spark, location, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = PayerKpis(claims(spark, {}, {}), location)
    running = job.start(
        read_inbox(spark, str(inbox), "claim_changes"), every="100 milliseconds"
    )

    def claims_after(**change):
        changes(spark, change).write.parquet(str(inbox), mode="append")
        # The first wait can end with a poll that began before the file landed.
        running.processAllAvailable()
        running.processAllAvailable()
        return collect_by_key(job.kpis(), "payer_id", "total_claims")

    try:
        assert claims_after(change_id=1, payer_id=2) == {1: 1, 2: 1}
        assert claims_after(change_id=3, operation="DELETE") == {1: 1}
        assert claims_after(change_id=2, payer_id=3) == {1: 1}
    finally:
        running.stop()


def test_tickets_are_matched_whichever_side_arrives_first(location, drill):
    new_job = partial(EarlyTickets, drill.table("providers"), location)
    job = drill.run(new_job, "claims", "claim_errors")
    drill.check(job.matches.read().drop("batch_id"), streams_sql.STREAM_CLAIM_TICKETS)


def test_open_alerts_do_not_depend_on_arrival_order(spark, location, drill):
    job = drill.run(partial(SlaAlerts, spark, location), "claim_changes")
    drill.check(job.open_alerts(), streams_sql.STREAM_SLA_ALERTS)


def test_an_alert_is_raised_by_the_clock_alone_and_cleared_by_a_decision(
    spark, location, tmp_path
):
    def alerts_after(days, **change):
        logged = {
            "change_id": days,
            "changed_at": SUBMITTED + timedelta(days),
            **change,
        }
        changes(spark, logged).write.parquet(f"{tmp_path}/inbox", mode="append")
        job = SlaAlerts(spark, location)
        job.start(
            read_inbox(spark, f"{tmp_path}/inbox", "claim_changes")
        ).awaitTermination()
        return collect_by_key(job.open_alerts(), "claim_id", "days_overdue")

    assert alerts_after(10, status="Pending", claim_type="Emergency") == {}
    assert alerts_after(12, claim_id=1) == {0: 2}
    assert alerts_after(13, status="Denied") == {}


def deliver_and_process(job, inbox, **arrivals):
    """Let rows of some tables arrive, and run a job until it has taken them in."""
    for name, rows in arrivals.items():
        rows.write.parquet(f"{inbox}/{name}", mode="append")
    streams = (
        read_inbox(rows.sparkSession, f"{inbox}/{n}", n) for n, rows in arrivals.items()
    )
    job.start(*streams).awaitTermination()
    return job


def test_the_feed_streams_on_records_worked_out_by_hand(spark, tmp_path):
    resent = {"patient_id": "P0", "icd10_code": "bad", "sent_at": "2024-03-02 23:59:59"}
    odd = {"claim_amount": None, "status": "Lost", "decision_date": "soon"}
    raw = feed(
        spark, {}, resent, {"claim_id": None}, {"submission_date": "2030-01-01"}, odd
    )

    def run(kind, *settings):
        job = kind(spark, f"{tmp_path}/{kind.__name__}", *settings)
        return deliver_and_process(job, f"{job.location}-inbox", raw_claims=raw)

    assert collect_by_key(
        run(ClaimIntake, AS_OF).outcomes(), "ingest_seq", "outcome", "icd10_flag"
    ) == {
        0: ("accepted", 0),
        1: ("accepted", 1),
        2: ("drop_null_ids", None),
        3: ("remove_future_dates", None),
        4: ("accepted", 0),
    }
    bills = run(LatestBills, AS_OF).bills.read()
    assert collect_by_key(bills, "ingest_seq", "claim_amount", "copies") == {
        1: (100, 2),
        4: (None, 1),
    }
    assert set(values(run(DailyQuality).counts.read())) == {
        ("portal", SUBMITTED, 1, 0, 0, 1, 0, 0, 0),
        ("portal", None, 4, 1, 1, 0, 1, 1, 0),
    }


@pytest.fixture
def partitions_read(monkeypatch):
    """Give each run of four ids a partition, and note the partitions that any table reads."""
    monkeypatch.setattr(tables, "ID_RUN_BITS", 2)
    read, noted = tables.Table.read_folders, set()

    def read_and_note(table, folders):
        noted.update(folder.partition("/")[2] for folder in folders if "/" in folder)
        return read(table, folders)

    monkeypatch.setattr(tables.Table, "read_folders", read_and_note)
    return noted


def test_payer_figures_read_only_the_partitions_of_a_batch(
    spark, tmp_path, partitions_read
):
    job = PayerKpis(claims(spark, *[{}] * 40), f"{tmp_path}/job")
    deliver_and_process(
        job,
        tmp_path,
        claim_changes=changes(spark, *({"claim_id": n} for n in range(40))),
    )
    partitions_read.clear()
    old_and_new = {"change_id": 50, "claim_id": 1, "payer_id": 2}, {
        "change_id": 51,
        "claim_id": 41,
    }
    deliver_and_process(job, tmp_path, claim_changes=changes(spark, *old_and_new))
    assert partitions_read == {"id_run=0", "id_run=10"}
    assert collect_by_key(job.kpis(), "payer_id", "total_claims") == {1: 40, 2: 1}


def test_alerts_read_only_the_partitions_of_a_batch_and_its_week(
    spark, tmp_path, partitions_read
):
    def pending(claim_id):
        submitted = SUBMITTED + timedelta(weeks=claim_id // 4)
        return {"claim_id": claim_id, "status": "Pending", "submission_date": submitted}

    job = SlaAlerts(spark, f"{tmp_path}/job")
    deliver_and_process(
        job, tmp_path, claim_changes=changes(spark, *map(pending, range(40)))
    )
    partitions_read.clear()
    later = {"change_id": 50, "claim_id": 41, "changed_at": date(2024, 4, 2)}
    deliver_and_process(job, tmp_path, claim_changes=changes(spark, later))
    assert partitions_read == {"id_run=0", "id_run=10", "due_week=2024-04-01"}
    assert collect_by_key(
        job.open_alerts(), "claim_id", "days_overdue"
    ) == dict.fromkeys(range(4), 1)


def test_late_tickets_match_up_to_720_hours_from_few_partitions(
    spark, tmp_path, partitions_read
):
    def raised(*times):
        rows = (
            {"error_id": n, "claim_id": c, "detected_at": t}
            for n, (c, t) in enumerate(times)
        )
        return make_dataframe(spark, "claim_errors", rows)

    job = EarlyTickets(make_dataframe(spark, "providers", []), f"{tmp_path}/job")
    entered = {"created_at": "2024-03-01 12:00:00"}
    deliver_and_process(
        job, tmp_path, claims=claims(spark, *[entered] * 40), claim_errors=raised()
    )
    partitions_read.clear()
    tickets = raised(
        (1, "2024-03-31 12:00:00"),
        (1, "2024-03-31 12:00:00.000001"),
        (1, "2024-03-01 11:59:59"),
        (41, "2024-03-01 12:00:00"),
    )
    deliver_and_process(
        job,
        tmp_path,
        claims=claims(spark, entered | {"claim_id": 41}),
        claim_errors=tickets,
    )
    assert partitions_read == {"id_run=0", "id_run=10"}
    assert collect_by_key(job.matches.read(), "error_id", "hours_to_detect") == {
        0: 720.0,
        3: 0.0,
    }
