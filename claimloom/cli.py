"""Clean, check and report on medical insurance claims."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.clock import today
from claimloom.models import anomalies, forecasts, segments
from claimloom.operators.accounting import rejected_claims
from claimloom.operators.cleaning import coerce_dates
from claimloom.plans import analysis, database_load, etl, incremental, warehouse
from claimloom.plans.publication import PublishedWarehouse
from claimloom.queries.catalog import QUERIES
from claimloom.session import build_session
from claimloom.sources import files, inputs
from claimloom.sources.database import Database
from claimloom.sources.store import ClaimStore
from claimloom.streaming import intake
from claimloom.streaming.payer_kpis import PayerKpis
from claimloom.streaming.runtime import read_inbox
from claimloom.streaming.sla_alerts import SlaAlerts
from claimloom.streaming.tickets import EarlyTickets

Arguments = argparse.Namespace

_STREAM_NAMES = (
    "ingest",
    "deliveries",
    "deduplicate",
    "quality",
    "payer-kpis",
    "tickets",
    "sla-alerts",
)

_FORECASTS = {
    "denial-risk": forecasts.denial_risk,
    "turnaround": forecasts.turnaround,
    "recovery": forecasts.pending_recovery,
}


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    raw_df = inputs.read_parquet(spark, args.feed, "raw_claims")
    return coerce_dates(raw_df, args.date_format) if args.date_format else raw_df


def _read_clean_claims(spark: SparkSession, args: Arguments) -> DataFrame:
    return ClaimStore(spark, args.store).clean.read()


def _create_database(spark: SparkSession, url: str, args: Arguments) -> Database:
    options = files.read_json(spark, args.jdbc_options) if args.jdbc_options else None
    return Database(spark, url, options)


def _read_tables(spark: SparkSession, args: Arguments) -> dict[str, DataFrame]:
    if files.exists(spark, f"{args.warehouse}/claims.parquet"):
        tables = inputs.read_inputs(spark, args.warehouse, *inputs.WAREHOUSE_TABLES)
    else:
        tables = warehouse.open_star_schema(spark, args.warehouse)
    if args.merged:
        tables["claims"] = incremental.ClaimCdcTable(spark, args.merged).claims()
    return tables


def _deliver(result_df: DataFrame, args: Arguments) -> None:
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(args.rows, truncate=False)


def load(spark: SparkSession, args: Arguments) -> None:
    """Clean a Parquet feed, overwrite the clean table and print the audit report."""
    report = etl.run_etl(
        _read_feed(spark, args), args.store, args.as_of, args.approximate
    )
    print(json.dumps(report, indent=2, default=str))


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Clean a directory of CSV deliveries, overwrite the clean table and print the audit report."""
    report = etl.run_etl_from_csv(
        spark,
        args.deliveries,
        args.store,
        args.as_of,
        args.approximate,
        by_header=args.by_header,
    )
    print(json.dumps(report, indent=2, default=str))


def take_in_csv(spark: SparkSession, args: Arguments) -> None:
    """Ingest CSV files of any layout without cleaning them, mapping columns by header."""
    etl.load_csv_by_header(spark, args.deliveries, args.store)
    ClaimStore(spark, args.store).rejected_files.read().show(args.rows, truncate=False)


def upkeep(spark: SparkSession, args: Arguments) -> None:
    """Compact a clean table's fragmented month partitions and print orphaned directories."""
    print(*incremental.run_table_maintenance(spark, args.output), sep="\n")


def merge_batch(spark: SparkSession, args: Arguments) -> None:
    """Clean one batch of the feed and merge it into the clean table."""
    incremental.merge_batch(
        _read_feed(spark, args), args.store, args.as_of, args.batch_no
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Reload the recent service months of the clean table."""
    incremental.refresh_months(
        _read_feed(spark, args), args.store, args.as_of, args.first_month
    )


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write the records rejected during cleaning, each with the step that rejected it."""
    rejected_df = rejected_claims(_read_feed(spark, args), args.as_of)
    ClaimStore(spark, args.store).rejected_claims.replace(rejected_df)


def analyse(spark: SparkSession, args: Arguments) -> None:
    """Write the CSV exports and dashboard tables, and print the headline KPIs."""
    if args.source.startswith("jdbc:"):
        database = _create_database(spark, args.source, args)
        tables = analysis.run_analysis_from_database(database, args.output)
    else:
        tables = analysis.run_analysis(
            ClaimStore(spark, args.source).clean.read(), args.output
        )
    tables["headline_kpis"].read().show(vertical=True)


def refresh_exports(spark: SparkSession, args: Arguments) -> None:
    """Load a Parquet feed and overwrite the CSV exports stored alongside the clean table."""
    tables = analysis.refresh_bi_exports(
        _read_feed(spark, args), args.store, args.as_of
    )
    tables["headline_kpis"].read().show(vertical=True)


def load_database(spark: SparkSession, args: Arguments) -> None:
    """Copy the clean table and its error flags to a relational database."""
    database_load.load_database(
        _read_clean_claims(spark, args), _create_database(spark, args.url, args)
    )


def load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load the warehouse rows that pass schema validation and print rejection counts by reason."""
    rejected_df = warehouse.load_warehouse(_read_tables(spark, args), args.output)[
        "quarantine"
    ]
    rejected_df.groupBy("table_name", "reason").count().show(100, truncate=False)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the warehouse as catalog tables, with a live executive view."""
    PublishedWarehouse(spark, args.namespace, args.output).publish(
        _read_tables(spark, args)
    )


def publish_changes(spark: SparkSession, args: Arguments) -> None:
    """Apply a change log to the claims of a published warehouse."""
    changes_df = inputs.read_parquet(spark, args.changes, "claim_changes")
    PublishedWarehouse(spark, args.namespace, args.output).apply_changes(changes_df)


def build_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the star schema from the clean table."""
    warehouse.build_star_schema(_read_clean_claims(spark, args), args.output)


def check_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Validate the warehouse's key and column constraints, and print the violations."""
    results = warehouse.check_warehouse(_read_tables(spark, args), args.output)
    results["unique_keys"].filter("status = 'FAIL'").show(100, truncate=False)
    results["columns"].filter("status = 'FAIL'").show(100, truncate=False)
    results["foreign_keys"].groupBy("table_name", "column_name").count().show(
        truncate=False
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Write the standard warehouse reports and print the executive KPIs."""
    reports = warehouse.run_warehouse_reports(
        _read_tables(spark, args), args.output, args.as_of
    )
    reports["executive_kpis"].show(vertical=True)


def merge_changes(spark: SparkSession, args: Arguments) -> None:
    """Merge a change log into the output claims table, seeding it from the warehouse if needed."""
    cdc_table = incremental.ClaimCdcTable(spark, args.output)
    if not cdc_table.states.exists:
        cdc_table.adopt(inputs.read_input(spark, args.warehouse, "claims"))
    cdc_table.merge(inputs.read_parquet(spark, args.changes, "claim_changes"))


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Train a model on the claims before the cutoff and score the later ones."""
    _FORECASTS[args.outcome](_read_tables(spark, args), args.cutoff, args.output)


def segment_providers(spark: SparkSession, args: Arguments) -> None:
    """Group the providers into peer segments."""
    segments.provider_segments(_read_tables(spark, args)["claims"], args.output)


def score_billing(spark: SparkSession, args: Arguments) -> None:
    """Write the claims with billing or payment anomalies and print counts by finding."""
    anomalies.detect_billing_anomalies(_read_tables(spark, args), args.output).groupBy(
        "finding"
    ).count().show()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of tables."""
    query_fn = QUERIES[args.name]
    kwargs = (
        {"as_of": args.as_of}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    _deliver(query_fn(spark, args.tables, **kwargs), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL statement on the warehouse's tables and the executive view."""
    warehouse.register_views(_read_tables(spark, args))
    _deliver(spark.sql(args.statement), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    inbox = args.inbox
    output = args.output
    interval = args.every

    def read_stream(table: str) -> DataFrame:
        return read_inbox(spark, f"{inbox}/{table}", table)

    read_static = partial(inputs.read_input, spark, inbox)
    match args.job:
        case "ingest":
            stream_query = intake.ClaimIntake(spark, output).start(
                read_stream("raw_claims"), interval
            )
        case "deliveries":
            stream_query = intake.DeliveryIntake(spark, output).start(
                f"{inbox}/deliveries", interval
            )
        case "deduplicate":
            stream_query = intake.LatestBills(spark, output).start(
                read_stream("raw_claims"), interval
            )
        case "quality":
            stream_query = intake.DailyQuality(spark, output).start(
                read_stream("raw_claims"), interval
            )
        case "payer-kpis":
            stream_query = PayerKpis(read_static("claims"), output).start(
                read_stream("claim_changes"), interval
            )
        case "tickets":
            job = EarlyTickets(read_static("providers"), output)
            stream_query = job.start(
                read_stream("claims"), read_stream("claim_errors"), interval
            )
        case "sla-alerts":
            stream_query = SlaAlerts(spark, output).start(
                read_stream("claim_changes"), interval
            )
    stream_query.awaitTermination()


_COMMANDS = {
    load: ("feed", "store", "--as-of", "--date-format", "--approximate"),
    load_csv: ("deliveries", "store", "--as-of", "--approximate", "--by-header"),
    take_in_csv: ("deliveries", "store", "--rows"),
    upkeep: ("output",),
    merge_batch: ("feed", "store", "batch_no", "--as-of", "--date-format"),
    refresh: ("feed", "store", "first_month", "--as-of", "--date-format"),
    quarantine: ("feed", "store", "--as-of", "--date-format"),
    analyse: ("source", "output", "--jdbc-options"),
    refresh_exports: ("feed", "store", "--as-of", "--date-format"),
    load_database: ("store", "url", "--jdbc-options"),
    build_warehouse: ("store", "output"),
    load_warehouse: ("warehouse", "output", "--merged"),
    publish: ("warehouse", "namespace", "output", "--merged"),
    publish_changes: ("changes", "namespace", "output"),
    check_warehouse: ("warehouse", "output", "--merged"),
    report: ("warehouse", "output", "--as-of", "--merged"),
    merge_changes: ("warehouse", "changes", "output"),
    forecast: ("outcome", "warehouse", "output", "cutoff", "--merged"),
    segment_providers: ("warehouse", "output", "--merged"),
    score_billing: ("warehouse", "output", "--merged"),
    query: ("name", "tables", "--as-of", "--rows", "--save-to"),
    sql: ("warehouse", "statement", "--merged", "--rows", "--save-to"),
    stream: ("job", "inbox", "output", "--every"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    arg_specs = {
        "feed": {"help": "Parquet file or folder of raw claim records"},
        "deliveries": {"help": "folder of delivered CSV files"},
        "store": {"help": "location of the clean table, its flags and its audit log"},
        "source": {
            "help": "location of the clean table, or the JDBC address of its database"
        },
        "namespace": {"help": "name of the catalog's database to publish in"},
        "warehouse": {
            "help": "folder of <table>.parquet files, or the output of build-warehouse"
        },
        "changes": {"help": "Parquet file or folder of changes to the claims"},
        "output": {"help": "location to write to"},
        "batch_no": {"type": int, "help": "number to mark the batch's rows with"},
        "first_month": {"help": "first service month to reload, as YYYY-MM"},
        "url": {"help": "JDBC address of the database"},
        "outcome": {"choices": _FORECASTS},
        "cutoff": {
            "type": date.fromisoformat,
            "help": "first day that training does not see",
        },
        "job": {"choices": _STREAM_NAMES},
        "inbox": {
            "help": "folder with a subfolder per arriving table, and fixed <table>.parquet"
        },
        "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
        "tables": {"help": "folder of <table>.parquet files"},
        "statement": {"help": "such as 'SELECT * FROM vw_executive_kpis'"},
        "--merged": {"help": "take the claims from this output of merge-changes"},
        "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
        "--save-to": {
            "help": "write all rows to this new Parquet folder and print none"
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": today(),
            "help": "default: today, UTC",
        },
        "--date-format": {
            "help": "such as MM/dd/yyyy, if the feed's dates are not YYYY-MM-DD"
        },
        "--approximate": {
            "action": "store_true",
            "help": "impute with approximate medians",
        },
        "--by-header": {
            "action": "store_true",
            "help": "match columns by each file's header",
        },
        "--jdbc-options": {
            "help": "JSON file of JDBC options, such as user and password"
        },
        "--every": {
            "help": "keep running, such as every '1 minute'; default: catch up and stop"
        },
    }
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        command_name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
