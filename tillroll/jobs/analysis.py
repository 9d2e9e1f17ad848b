"""End-to-end sales analysis: load, profile, archive, clean, store, verify and report."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    posexplode,
    row_number,
    when,
)

from tillroll.operators import kpis, rankings, trends
from tillroll.operators.cleaning import (
    clean_sales,
    conform_to_schema,
    build_typed_columns,
)
from tillroll.operators.ordering import ranking_order
from tillroll.schema import MONTH_KEYS, PRODUCT_KEYS
from tillroll.sources import csv_files, filesystem, store
from tillroll.workspace import materialize

PREVIEW_ROWS = 5


def run_sales_analysis(
    spark: SparkSession,
    source: str,
    target: str,
    multiline: bool = True,
    preview: bool = True,
) -> DataFrame:
    """Analyse the CSV exports in ``source`` and return one row per reported metric.

    Overwrites three folders under ``target``: ``raw`` archives every record as CSV, ``clean`` is
    the clean store, and ``report`` holds the metrics. Both locations may be on any file system
    that Spark supports. The exports are scanned once, and cleaning reads from the archive;
    each report then reads only the columns it needs from the store.
    """
    raw_path, store_path, report_path = (
        f"{target}/{name}" for name in ("raw", "clean", "report")
    )
    for path in (raw_path, store_path, report_path):
        filesystem.require_no_path_overlap(spark, source, path)

    raw_df = csv_files.read_sales_csv(spark, source, multiline, typed=False)
    n_raw, null_counts = _archive_and_profile(raw_df, raw_path)
    typed_df = conform_to_schema(csv_files.read_raw_csv(spark, raw_path, as_text=True))
    stored_df, n_clean = store.publish(clean_sales(typed_df), store_path)
    if preview:
        _show_preview("Raw lines", typed_df)
        # Show the clean data with its declared schema, then with the schema stored in its files.
        _show_preview("Clean lines", store.current_lines(spark, store_path))
        _show_preview("Stored lines", stored_df)

    sections = [
        # store.publish has already verified that the stored and clean row counts match.
        _build_row_section(
            "rows",
            _make_literal_df(
                spark, {"raw": n_raw, "clean": n_clean, "stored": n_clean}
            ),
        ),
        _build_row_section("nulls", _make_literal_df(spark, null_counts)),
        sales_report(stored_df),
    ]
    report_df = reduce(DataFrame.unionByName, sections)
    report_df.write.parquet(report_path, mode="overwrite")
    return spark.read.schema(report_df.schema).parquet(report_path)


def sales_report(clean: DataFrame) -> DataFrame:
    """Return the KPIs, the four rankings and the monthly revenue as one long-format DataFrame."""
    sums = [F.sum(measure).alias(measure) for measure in ("quantity", "line_total")]
    products_df = materialize(clean.groupBy(*PRODUCT_KEYS).agg(*sums))
    by_units_df = rankings.top_products_by_quantity(products_df)
    by_revenue_df = rankings.top_products_by_revenue(products_df)
    month_label = when(isnotnull("year"), format_string("%04d-%02d", *MONTH_KEYS))
    sections = [
        _build_row_section("kpi", kpis.kpi_summary(clean)),
        _build_ranking_section(
            "top_products_by_quantity", by_units_df, "units", PRODUCT_KEYS
        ),
        _build_ranking_section(
            "top_products_by_revenue", by_revenue_df, "revenue", PRODUCT_KEYS
        ),
        _build_ranking_section(
            "revenue_by_country",
            rankings.revenue_by_country(clean),
            "revenue",
            ["country"],
        ),
        _build_list_section(
            "monthly_revenue",
            trends.monthly_revenue(clean),
            MONTH_KEYS,
            month_label,
            "revenue",
        ),
        _build_ranking_section(
            "top_customers", rankings.top_customers(clean), "revenue", ["customer_id"]
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _archive_and_profile(raw_df: DataFrame, path: str) -> tuple[int, dict[str, int]]:
    """Archive the records, collecting the row count and post-cast null counts in the same pass."""
    observation = Observation()
    null_counts = [
        count_if(value.isNull()).alias(name)
        for name, value in build_typed_columns(raw_df).items()
    ]
    csv_files.write_raw_csv(
        raw_df.observe(observation, count("*").alias("n_rows"), *null_counts), path
    )
    counts = observation.get
    return counts.pop("n_rows"), counts


def _show_preview(title: str, df: DataFrame) -> None:
    print(title)
    df.printSchema()
    df.show(PREVIEW_ROWS)


def _make_literal_df(spark: SparkSession, values: Mapping[str, int]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def _build_row_section(section: str, df: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into one report row per column."""
    values = array(*(col(name).cast("double") for name in df.columns))
    long_df = df.select(posexplode(values).alias("index", "figure"))
    return _select_report_columns(
        long_df,
        section,
        long_df["index"] + 1,
        lit(df.columns)[long_df["index"]],
        "figure",
    )


def _build_ranking_section(
    section: str, ranking_df: DataFrame, measure: str, keys: Sequence[str]
) -> DataFrame:
    return _build_list_section(
        section, ranking_df, ranking_order(measure, keys), col(keys[0]), measure
    )


def _build_list_section(
    section: str,
    df: DataFrame,
    order_by: Sequence[Column | str],
    label: Column,
    measure: str,
) -> DataFrame:
    """Build one report row per row of a ranking or monthly series, numbered by ``order_by``."""
    return _select_report_columns(
        df, section, row_number().over(Window.orderBy(*order_by)), label, measure
    )


def _select_report_columns(
    df: DataFrame, section: str, position: Column, label: Column, measure: str
) -> DataFrame:
    description = col("description") if "description" in df.columns else lit(None)
    return df.select(
        lit(section).alias("section"),
        position.alias("position"),
        label.cast("string").alias("label"),
        description.cast("string").alias("description"),
        col(measure).cast("double").alias("figure"),
    )
