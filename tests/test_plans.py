"""Check physical plans for performance problems that run times on small tables would not reveal."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from claimloom.operators import accounting, joins, quality
from claimloom.operators.cleaning import clean_claims, specialty_medians
from claimloom.operators.dimensions import with_provider
from claimloom.plans.analysis import DASHBOARD_TABLES, EXPORTS, run_analysis
from claimloom.queries import analysis, warehouse
from claimloom.session import materialise, overridden
from claimloom.sources.deliveries import read_deliveries
from claimloom.sources.inputs import read_feed, read_inputs
from claimloom.sources.store import ClaimStore
from tests.support import AS_OF, LARGE_TABLE_SETTINGS

SLOW_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|collect_list"
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def clean(spark, awkward_dir):
    return clean_claims(read_feed(spark, awkward_dir), AS_OF)


def get_operator_names(plan):
    """Return the operator names in a formatted plan, from the scans up to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_shuffles_once_after_map_side_deduplication(clean, plan_of):
    operators = get_operator_names(plan_of(clean))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_feed_without_null_amounts_is_not_rescanned(spark, awkward_dir, plan_of):
    raw_df = read_feed(spark, awkward_dir)
    assert "Scan parquet" in plan_of(specialty_medians(raw_df))
    assert "Scan parquet" not in plan_of(
        specialty_medians(raw_df.dropna(subset=["claim_amount"]))
    )


def test_report_prunes_unused_feed_columns(spark, awkward_dir, plan_of):
    plan = plan_of(analysis.denied_value_by_payer(spark, awkward_dir))
    assert "payer_name" in plan
    assert not re.search("provider_name|diagnosis|icd10_code|md5", plan)


def test_refresh_filters_old_months_before_any_shuffle(spark, awkward_dir, plan_of):
    clean_df = clean_claims(read_feed(spark, awkward_dir), AS_OF, gather_months=True)
    plan = plan_of(clean_df.where(col("service_date") >= date(2024, 10, 1)))
    assert plan.rindex("2024-10-01") < plan.index(") Exchange")
    assert plan.rindex(") Exchange") < plan.index("md5")


def test_clean_table_reports_avoid_slow_operators(clean, plan_of):
    for name, report in (EXPORTS | DASHBOARD_TABLES).items():
        assert not SLOW_OPERATORS.search(plan_of(report(clean))), name


def test_month_filter_prunes_stored_table_partitions(spark, clean, location, plan_of):
    stored_df = ClaimStore(spark, location).clean.replace(clean)
    plan = plan_of(stored_df.where("year_month = '2024-10'"))
    assert re.search(r"PartitionFilters: .*2024-10", plan)


def test_pending_bottlenecks_pushes_down_filters(spark, awkward_dir, plan_of):
    plan = plan_of(warehouse.pending_bottlenecks(spark, awkward_dir))
    assert "EqualTo(status,Pending)" in plan
    assert "LessThan(submission_date,2024-12-21)" in plan
    assert "IsNull(resolved_at)" in plan


@pytest.mark.parametrize(
    "query", [warehouse.resubmission_success, warehouse.pending_backlog_daily]
)
def test_running_total_queries_avoid_range_joins(spark, awkward_dir, plan_of, query):
    assert not re.search("Join|Cartesian", plan_of(query(spark, awkward_dir)))


def test_table_over_row_limit_is_not_broadcast(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    with overridden(spark, LARGE_TABLE_SETTINGS):
        for size, should_broadcast in {5: True, 6: False}.items():
            joined_df = joins.lookup_small(
                spark.range(9), spark.range(size), ["id"], spread_by="id"
            )
            assert (
                "BroadcastExchange" in get_operator_names(plan_of(joined_df))
            ) == should_broadcast


def test_dimension_is_broadcast_only_when_small(spark, awkward_dir, plan_of, request):
    tables = read_inputs(spark, awkward_dir, "claims", "providers")
    assert "Exchange" not in get_operator_names(plan_of(with_provider(**tables)))
    request.getfixturevalue("large_plans")
    assert "BroadcastExchange" not in get_operator_names(
        plan_of(with_provider(**tables))
    )


def test_analysis_scans_clean_table_at_most_eight_times(spark, clean, location):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    stored_df = materialise(clean, "clean").coalesce(1)
    run_analysis(stored_df.mapInArrow(count_scan, stored_df.schema), location)
    assert scan_count.value <= 8


def test_duplicate_rule_shuffles_only_fingerprint_column(clean, plan_of):
    plan = plan_of(quality.validate_clean_claims(materialise(clean, "clean"), AS_OF))
    assert re.findall(
        r"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning", plan
    ) == ["1"]


def test_rejected_records_are_not_shuffled(spark, awkward_dir, plan_of):
    with overridden(spark, LARGE_TABLE_SETTINGS):
        rejected_df = accounting.rejected_claims(read_feed(spark, awkward_dir), AS_OF)
        assert "Exchange" not in get_operator_names(plan_of(rejected_df))


@pytest.mark.usefixtures("large_plans")
def test_delivery_line_numbers_are_not_recomputed(spark, tmp_path, plan_of):
    (tmp_path / "delivery.csv").write_text("header\nbroken\n")
    assert not re.search("Join|Window", plan_of(read_deliveries(spark, str(tmp_path))))
