"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks import schemas
from tillworks.jobs import (
    curation,
    gold_merge,
    history,
    mart,
    refresh,
    reports,
    reviews,
    scripts,
)
from tillworks.lake_reports import lake_reports
from tillworks.operators import dashboard
from tillworks.operators.batches import resent_batch_changes
from tillworks.operators.enrichment import complete_prompts
from tillworks.operators.reconcile import reconcile_layers
from tillworks.plans.index import discover_queries
from tillworks.scratch import materialize
from tillworks.session import build_session, object_store_settings
from tillworks.sources import bronze, layers
from tillworks.sources.tables import Table
from tillworks.streaming import layers as live_layers
from tillworks.streaming import reports as live_reports
from tillworks.streaming.inbox import read_inbox
from tillworks.streaming.sessions import maintain_store_sessions
from tillworks.streaming.tickets import maintain_ticket_totals

Options = argparse.Namespace

_SALES_STREAMS = {
    "bronze": live_layers.land_in_bronze,
    "gold": live_layers.maintain_gold,
    "hourly-sales": live_reports.maintain_hourly_sales,
    "ticket-totals": maintain_ticket_totals,
    "best-sellers": live_reports.maintain_daily_best_sellers,
    "sessions": maintain_store_sessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = _build_parser().parse_args(argv)
    endpoint = options.s3_endpoint
    spark = build_session(object_store_settings(endpoint) if endpoint else None)
    return options.run(spark, options) or 0


def _refresh(spark: SparkSession, options: Options) -> None:
    """Ingest a delivery, generate reviews for the best sellers, and rebuild Gold."""
    model = None if options.no_reviews else complete_prompts
    sales = _read_delivery(spark, options)
    for outcome in refresh.run_refresh_stages(
        sales, options.root, options.delivery, model
    ):
        print(outcome, flush=True)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Append a delivery to Bronze."""
    is_new = bronze.append_bronze(
        _read_delivery(spark, options), options.root, options.delivery
    )
    print("landed" if is_new else f"delivery {options.delivery} has landed before")


def _replace_batches(spark: SparkSession, options: Options) -> None:
    """Replace Bronze batches with corrected batches that have the same IDs."""
    corrections = _read_delivery(spark, options)
    if options.preview:
        _show_or_write(
            resent_batch_changes(bronze.scan_bronze(spark, options.root), corrections),
            options,
        )
    else:
        bronze.replace_batches(corrections, options.root)


def _refresh_gold(spark: SparkSession, options: Options) -> None:
    """Rebuild Gold from all of Bronze."""
    print(refresh.refresh_gold(spark, options.root))


def _refresh_reviews(spark: SparkSession, options: Options) -> int:
    """Generate reviews for the best sellers with the configured model."""
    outcome = refresh.refresh_reviews(spark, options.root)
    print(outcome)
    return int(outcome.status == "failed")


def _fill_reviews(spark: SparkSession, options: Options) -> None:
    """Generate a review for each sold product that does not have one yet."""
    current_reviews = reviews.fill_missing_reviews(
        bronze.scan_bronze(spark, options.root), options.root
    )
    print(f"{current_reviews.count()} products have a review")


def _merge(spark: SparkSession, options: Options) -> None:
    """Ingest a delivery and merge it into Gold without a full rebuild."""
    _ingest(spark, options)
    _catch_up(spark, options)


def _catch_up(spark: SparkSession, options: Options) -> None:
    """Update Gold with the rows ingested since the last merge, for example by a stream."""
    gold_merge.catch_up_gold(spark, options.root).groupBy("accion").count().orderBy(
        "accion"
    ).show()


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild the daily report from Bronze, in full or for the dates of newly ingested lines."""
    sales = bronze.scan_bronze(spark, options.root)
    if options.arrivals is None:
        reports.build_daily_report(sales, options.root)
    else:
        new_sales = bronze.scan_glob(spark, options.arrivals)
        dates = reports.backfill_daily_report(sales, new_sales, options.root)
        print(f"{len(dates)} dates rewritten")


def _validate(spark: SparkSession, options: Options) -> None:
    """Split Bronze into a clean table and a quarantine table."""
    sales = bronze.scan_bronze(spark, options.root)
    curation.validate_and_quarantine(sales, _read_catalog(spark, options), options.root)
    quarantine = curation.quarantined_lines(spark, options.root)
    quarantine.groupBy("motivo").count().orderBy("motivo").show()


def _repair(spark: SparkSession, options: Options) -> None:
    """Write a copy of Bronze with obvious errors repaired and duplicate batches removed."""
    sales = bronze.scan_bronze(spark, options.root)
    repaired = curation.publish_repaired_sales(
        sales, _read_catalog(spark, options), options.root
    )
    repaired.groupBy("arreglos").count().orderBy("arreglos").show(truncate=False)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact Bronze into a table partitioned by sale date."""
    curation.compact_by_day(bronze.scan_bronze(spark, options.root), options.root)


def _reconcile(spark: SparkSession, options: Options) -> int:
    """Show where Gold differs from Bronze, and exit with status 1 if it does."""
    sales = bronze.scan_bronze(spark, options.root)
    gold = layers.gold_or_empty(spark, options.root)
    differences = materialize(
        reconcile_layers(sales, gold).filter(col("estado") != "ok")
    )
    _show_or_write(differences, options)
    return int(not differences.isEmpty())


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Show the KPIs, store ranking, optional store detail and reviews."""
    gold = layers.scan_gold(spark, options.root)
    if gold is None:
        print("No data yet: run a refresh first.")
        return
    dashboard.dashboard_kpis(gold).show(truncate=False)
    dashboard.store_ranking(gold).show(options.rows, truncate=False)
    if options.store is not None:
        dashboard.store_detail(gold, options.store).show(options.rows, truncate=False)
    reviews_snapshot = layers.REVIEWS.open(spark, options.root)
    if reviews_snapshot.exists:
        reviews_snapshot.read().show(options.rows, truncate=False)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run Spark SQL over the views v_bronze_ventas, ventas_raw and v_gold_reporte."""
    layers.register_layer_views(spark, options.root)
    _show_or_write(spark.sql(options.statement), options)


def _script(spark: SparkSession, options: Options) -> None:
    """Run a SQL script over the Bronze and Gold views and show each result."""
    script = (
        Path(options.file).read_text("utf-8")
        if options.file
        else scripts.standard_queries_script()
    )
    for name, result in scripts.run_script(spark, options.root, script):
        print(name)
        result.show(options.rows, truncate=False)


def _build_history(spark: SparkSession, options: Options) -> None:
    """Reconstruct the end-of-day history of Gold from Bronze and the upload log."""
    uploads = schemas.require_schema(
        spark.read.parquet(options.uploads), schemas.UPLOADS
    )
    history.publish_gold_history(
        bronze.scan_bronze(spark, options.root), uploads, options.root
    )


def _gold_as_of(spark: SparkSession, options: Options) -> None:
    """Show Gold as of the end of a given day, using the stored history."""
    _show_or_write(history.gold_as_of(spark, options.root, options.date), options)


def _load_mart(spark: SparkSession, options: Options) -> None:
    """Load ticket lines into the fact and dimension tables for reporting tools."""
    sales = _read_delivery(spark, options)
    catalog = _read_catalog(spark, options)
    is_new = mart.load_mart(sales, catalog, options.root, options.load)
    print("loaded" if is_new else f"load {options.load} was made before")


def _report(spark: SparkSession, options: Options) -> None:
    """Run one of the standard reports over the layers of a lake."""
    _show_or_write(lake_reports()[options.report](spark, options.root), options)


def _folders(spark: SparkSession, options: Options) -> None:
    """List a table's current data folders, or those it no longer references."""
    known_tables = {
        table.location: table for table in (layers.GOLD_REPORT, layers.REVIEWS)
    }
    fallback_table = Table(options.location, schemas.schema())
    snapshot = known_tables.get(options.location, fallback_table).open(
        spark, options.root
    )
    for folder in (
        snapshot.unused_folders() if options.unused else snapshot.data_folders()
    ):
        print(folder)


def _stream(spark: SparkSession, options: Options) -> None:
    """Incrementally update one table from the sales files that arrive in an inbox."""
    start_query = _SALES_STREAMS[options.table]
    start_query(
        read_inbox(spark, options.inbox), options.root, options.every
    ).awaitTermination()


def _stream_alerts(spark: SparkSession, options: Options) -> None:
    """Raise and clear data quality alerts for incoming batches with too many invalid lines."""
    sales = read_inbox(spark, options.inbox)
    catalog = _read_catalog(spark, options)
    query = live_reports.maintain_quality_alerts(
        sales, catalog, options.root, options.every
    )
    query.awaitTermination()


def _stream_reviews(spark: SparkSession, options: Options) -> None:
    """Maintain daily sales and review aggregates per product from two inboxes."""
    sales = read_inbox(spark, options.inbox)
    reviews = read_inbox(spark, options.review_inbox, schemas.CUSTOMER_REVIEWS)
    query = live_reports.maintain_product_days(
        sales, reviews, options.root, options.every
    )
    query.awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query over a folder of raw tables."""
    _show_or_write(discover_queries()[options.name](spark, options.data_dir), options)


def _read_delivery(spark: SparkSession, options: Options) -> DataFrame:
    # Infer the schema from the files so that validation before ingestion sees their actual schema.
    sales = bronze.scan_glob(spark, options.sales)
    if options.batch is None:
        return sales
    return sales.withColumn("lote_id", lit(options.batch).cast("long"))


def _read_catalog(spark: SparkSession, options: Options) -> DataFrame:
    return schemas.require_schema(spark.read.parquet(options.catalog), schemas.CATALOG)


def _show_or_write(result: DataFrame, options: Options) -> None:
    if options.output is None:
        result.show(options.rows, truncate=False)
    else:
        result.write.parquet(options.output)


_ARGUMENTS = {
    "root": {"help": "the lake: a local path or a URI such as s3a://bucket/prefix"},
    "sales": {"help": "Parquet file, folder or pattern with the ticket lines"},
    "catalog": {"help": "Parquet file or folder with the product list"},
    "location": {"help": "a table's place in the lake, such as gold/store_report"},
    "report": {
        "choices": lake_reports(),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "the SQL text"},
    "table": {"choices": _SALES_STREAMS},
    "inbox": {"help": "the folder in which sales files arrive"},
    "review_inbox": {"help": "the folder in which review files arrive"},
    "uploads": {"help": "Parquet file or folder with the log of uploads"},
    "load": {"type": int, "help": "the load's number; repeating one changes nothing"},
    "date": {"type": date.fromisoformat, "help": "a day, as yyyy-MM-dd"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {
        "help": "the folder with bronze_ventas.parquet and the other raw tables"
    },
    "--delivery": {
        "help": "a name for the delivery, so that a repeat does not land it twice"
    },
    "--batch": {
        "type": int,
        "help": "the lote_id to give to all lines, for files without one",
    },
    "--no-reviews": {"action": "store_true", "help": "make no model calls"},
    "--arrivals": {
        "help": "Parquet files of newly landed lines, whose dates are to be rewritten"
    },
    "--preview": {
        "action": "store_true",
        "help": "only show what would change in each batch",
    },
    "--unused": {
        "action": "store_true",
        "help": "list the folders that may be cleared away",
    },
    "--store": {"help": "the store to show by category"},
    "--every": {
        "help": "keep running at an interval like '5 minutes' (default: catch up once)"
    },
    "--file": {"help": "a file of SQL statements (default: the standard questions)"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "rows to print (default: %(default)s)",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing"
    },
}

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Options], int | None], list[str]]
] = {
    "refresh": (_refresh, ["root", "sales", "--delivery", "--batch", "--no-reviews"]),
    "land": (_ingest, ["root", "sales", "--delivery", "--batch"]),
    "correct": (
        _replace_batches,
        ["root", "sales", "--batch", "--preview", "--rows", "--output"],
    ),
    "merge": (_merge, ["root", "sales", "--delivery", "--batch"]),
    "catch-up": (_catch_up, ["root"]),
    "refresh-gold": (_refresh_gold, ["root"]),
    "refresh-reviews": (_refresh_reviews, ["root"]),
    "fill-reviews": (_fill_reviews, ["root"]),
    "backfill": (_backfill, ["root", "--arrivals"]),
    "validate": (_validate, ["root", "catalog"]),
    "repair": (_repair, ["root", "catalog"]),
    "compact": (_compact, ["root"]),
    "reconcile": (_reconcile, ["root", "--rows", "--output"]),
    "dashboard": (_dashboard, ["root", "--store", "--rows"]),
    "report": (_report, ["root", "report", "--rows", "--output"]),
    "folders": (_folders, ["root", "location", "--unused"]),
    "sql": (_sql, ["root", "statement", "--rows", "--output"]),
    "script": (_script, ["root", "--file", "--rows"]),
    "build-history": (_build_history, ["root", "uploads"]),
    "gold-as-of": (_gold_as_of, ["root", "date", "--rows", "--output"]),
    "load-mart": (_load_mart, ["root", "sales", "catalog", "load", "--batch"]),
    "stream": (_stream, ["root", "inbox", "table", "--every"]),
    "stream-alerts": (_stream_alerts, ["root", "inbox", "catalog", "--every"]),
    "stream-reviews": (_stream_reviews, ["root", "inbox", "review_inbox", "--every"]),
    "query": (_query, ["name", "data_dir", "--rows", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Point-of-sale analytics."
    )
    parser.add_argument(
        "--s3-endpoint", help="the URL of an S3-compatible store for s3a:// paths"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
