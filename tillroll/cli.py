"""Command-line interface: ``python -m tillroll COMMAND``. Locations may be local paths or URIs."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import analysis, conversion, erasure, publishing, star_schema
from tillroll.models import anomalies, categories, segments
from tillroll.operators import (
    baskets,
    customers,
    itemsets,
    kpis,
    products,
    quality,
    rankings,
    similarity,
    trends,
)
from tillroll.plans import named_queries
from tillroll.session import get_session
from tillroll.sources import csv_files, store, workbooks
from tillroll.streaming import ingest, reports, sources

# Reports whose only required input is the clean sales DataFrame.
REPORTS = {
    report.__name__: report
    for report in (
        analysis.sales_report,
        anomalies.invoice_anomalies,
        baskets.product_centrality,
        baskets.product_groups,
        baskets.product_pair_rules,
        categories.categorise_products,
        customers.cohort_retention,
        customers.customer_concentration,
        customers.customer_revenue_bridge,
        customers.customer_revenue_deciles,
        customers.customer_rfm,
        customers.repurchase_intervals,
        customers.rolling_active_customers,
        itemsets.frequent_itemsets,
        kpis.basket_percentiles,
        kpis.kpi_cube,
        kpis.kpi_summary,
        kpis.order_totals,
        products.price_elasticity,
        products.product_abc,
        products.product_labels,
        products.product_price_history,
        products.product_seasonality,
        products.quantity_outliers,
        quality.invoice_conflicts,
        quality.spelling_variants,
        rankings.country_share,
        rankings.monthly_product_ranks,
        rankings.top_products_per_country,
        segments.customer_segments,
        similarity.similar_customers,
        trends.country_year_over_year,
        trends.daily_revenue_rolling,
        trends.monthly_trend,
        trends.price_volume_bridge,
        trends.weekday_hour_sales,
    )
}

# Maps each streaming job name to its source reader and job factory.
STREAMS = {
    "clean-sales": (sources.read_message_stream, ingest.message_ingest),
    "country-revenue": (sources.read_message_stream, reports.country_revenue),
    "csv-ingest": (sources.read_sales_stream, ingest.csv_ingest),
    "customer-totals": (sources.read_feed_stream, reports.customer_totals),
    "hourly-sales": (sources.read_feed_stream, reports.hourly_sales),
    "kpis": (sources.read_feed_stream, reports.monthly_kpis),
    "lateness": (sources.read_feed_stream, reports.lateness_report),
    "monthly-revenue": (sources.read_feed_stream, reports.monthly_revenue),
    "order-totals": (sources.read_feed_stream, reports.order_totals),
    "quick-cancellations": (sources.read_feed_stream, ingest.quick_cancellations),
    "top-products": (sources.read_feed_stream, reports.top_products),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result = args.run(get_session(), args)
    result.show(args.rows, truncate=60)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive, clean, store and report on a folder of CSV exports."""
    report_df = analysis.run_sales_analysis(
        spark, args.exports, args.target, not args.single_line
    )
    return report_df.orderBy("section", "position")


def _convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a folder of workbooks to CSV, and list those that cannot be read."""
    return conversion.convert_workbooks_to_csv(
        spark, args.workbooks, args.csv
    ).unreadable


def _load_workbooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a folder of workbooks to CSV and load the result into a clean store."""
    stored_df = conversion.load_workbooks_to_store(
        spark, args.workbooks, args.csv, args.store
    )
    return publishing.compute_control_totals(stored_df).orderBy("year", "month")


def _check_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a folder of CSV exports before loading it."""
    return csv_files.mark_duplicate_files(
        csv_files.validate_exports(spark, args.exports)
    ).orderBy("file_name")


def _check_workbooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a folder of workbooks before converting it."""
    return workbooks.workbook_shapes(
        workbooks.read_sheet_rows(spark, args.workbooks)
    ).orderBy("file_name")


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge new lines from CSV exports into a store partitioned by month, creating it if needed."""
    lines_df = csv_files.read_sales_csv(spark, args.exports)
    return publishing.merge_delivery(lines_df, args.store).orderBy("year", "month")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the month partitions of a store that merges have left with many small files."""
    store.compact(spark, args.store)
    return publishing.compute_control_totals(
        store.read_clean_parquet(spark, args.store)
    ).orderBy("year", "month")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the stopped clean-sales stream's store from quarantine, and count all messages ever quarantined."""
    ingest.backfill(spark, args.folder)
    return (
        ingest.read_quarantined_messages(spark, args.folder).groupBy("reason").count()
    )


def _star_schema(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a clean store as a fact table with customer, product and date dimensions."""
    schema = star_schema.publish_star_schema(
        store.read_clean_parquet(spark, args.store), args.target
    )
    return star_schema.sales_by_customer_version(schema).orderBy(
        *star_schema.CUSTOMER_VERSION_KEYS
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Permanently erase customers inactive since a cutoff date from an archive and a store."""
    summary_df = erasure.erase_lapsed_customers(
        spark, args.archive, args.store, args.inactive_since
    )
    return summary_df.orderBy("year", "month")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on a clean store: by default the KPIs, rankings and monthly revenue."""
    if args.months:
        clean_df = store.read_period(spark, args.store, *args.months)
    else:
        clean_df = store.read_clean_parquet(spark, args.store)
    return _write_and_reload(REPORTS[args.name](clean_df), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of tables."""
    return _write_and_reload(
        named_queries()[args.name](spark, args.data_dir), args.output
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the unprocessed files in a folder."""
    read_stream, make_job = STREAMS[args.name]
    job = make_job(read_stream(spark, args.inbox), args.folder)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
    return job.read(spark)


def _write_and_reload(df: DataFrame, output_path: str | None) -> DataFrame:
    if not output_path:
        return df
    df.write.parquet(output_path)
    return df.sparkSession.read.parquet(output_path)


def _year_month(text: str) -> store.YearMonth:
    first_day = datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Sales analytics over invoice lines."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, *path_args, choices=None) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if choices:
            command.add_argument(
                "name",
                choices=sorted(choices),
                metavar="NAME",
                help="one of: %(choices)s",
            )
        for path_arg in path_args:
            command.add_argument(path_arg)
        command.add_argument(
            "--rows", type=int, default=100, help="number of result rows to print"
        )
        command.set_defaults(run=handler)
        return command

    analyse = add_command("analyse", _analyse, "exports", "target")
    analyse.add_argument(
        "--single-line",
        action="store_true",
        help="no field spans lines, which saves a pass",
    )
    add_command("convert", _convert, "workbooks", "csv")
    add_command("load-workbooks", _load_workbooks, "workbooks", "csv", "store")
    add_command("check-exports", _check_exports, "exports")
    add_command("check-workbooks", _check_workbooks, "workbooks")
    add_command("merge", _merge, "exports", "store")
    add_command("compact", _compact, "store")
    add_command("backfill", _backfill, "folder")
    add_command("star-schema", _star_schema, "store", "target")
    erase = add_command("erase", _erase, "archive", "store")
    erase.add_argument(
        "--inactive-since", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    report = add_command("report", _report, "store")
    report.add_argument(
        "--name",
        choices=sorted(REPORTS),
        default="sales_report",
        metavar="NAME",
        help="%(choices)s",
    )
    report.add_argument(
        "--months",
        nargs=2,
        type=_year_month,
        metavar="YYYY-MM",
        help="first and last month to read",
    )
    query = add_command("query", _query, "data_dir", choices=named_queries())
    for command in (report, query):
        command.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
    stream = add_command("stream", _stream, "inbox", "folder", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running with a batch this often, such as '1 minute'"
    )
    return parser
