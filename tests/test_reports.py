"""Test the core reports on a 15-row dataset whose results can be verified by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute_force, builders
from tests.builders import make_line
from tests.comparing import assert_same_rows, rows
from tillroll.operators import customers, kpis, quality, rankings, trends
from tillroll.operators.cleaning import clean_sales
from tillroll.plans.inputs import read_typed_history
from tillroll.schema import CLEAN_TYPES
from tillroll.sources.csv_files import read_sales_csv


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "sales.csv"
    path.write_text(builders.SMALL_EXPORT)
    return read_sales_csv(spark, str(path)).drop("file_name")


@pytest.fixture(scope="module")
def clean(lines):
    return clean_sales(lines)


def collect_as_floats(df):
    return brute_force.decimals_to_floats(rows(df))


def test_profile(lines):
    assert rows(quality.table_shape(lines)) == [(15, 8)]
    assert rows(quality.null_counts(lines)) == [(0, 0, 2, 0, 0, 0, 2, 0)]
    assert rows(quality.describe_schema(lines))[5] == (
        6,
        "unit_price",
        "decimal(14,4)",
        True,
    )


def test_funnel_counts_each_row_under_first_failed_rule(lines):
    assert rows(quality.cleaning_funnel(lines)) == [(15, 2, 2, 1, 1, 9)]


def test_clean_sales_matches_declared_schema(clean):
    assert clean.dtypes == list(CLEAN_TYPES.items())


def test_total_revenue_and_kpi_summary(clean):
    assert collect_as_floats(kpis.total_revenue(clean)) == [(127.61,)]
    assert collect_as_floats(kpis.kpi_summary(clean)) == [
        (127.61, 5, 4, 6, 25.52, 25.6)
    ]


def test_products_are_ranked_per_stock_code_and_description(clean):
    assert collect_as_floats(rankings.top_products_by_quantity(clean, k=5)) == [
        ("CARD", "CARD , SMALL", 110),
        ("MUG", "RED MUG", 8),
        ("MUG", "RED MUG LARGE", 4),
        ("FRAME", '7" FRAME', 3),
        ("LAMP", "TWO\nLINES", 1),
    ]
    by_revenue = collect_as_floats(rankings.top_products_by_revenue(clean, k=None))
    assert [revenue for _, _, revenue in by_revenue] == [
        46.2,
        30.0,
        20.4,
        18.0,
        12.0,
        1.01,
        0.0,
    ]


def test_rankings_break_ties_by_key(clean):
    assert collect_as_floats(rankings.revenue_by_country(clean)) == [
        ("United Kingdom", 67.61),
        ("France", 30),
        ("Germany", 30),
    ]
    assert collect_as_floats(
        rankings.revenue_by_country(clean, k=1, exclude=["United Kingdom"])
    ) == [("France", 30)]
    assert collect_as_floats(rankings.top_customers(clean)) == [
        (14, 42),
        (12, 30),
        (13, 30),
        (11, 25.61),
    ]


def test_revenue_shares(clean):
    shares = {
        country: share
        for country, _, share in collect_as_floats(rankings.country_share(clean))
    }
    assert shares == {"United Kingdom": 52.98, "France": 23.51, "Germany": 23.51}
    assert collect_as_floats(customers.customer_concentration(clean, k=2)) == [
        (72.0, 127.61, 56.42)
    ]


def test_month_without_sales_is_omitted_and_next_month_growth_is_null(clean):
    assert collect_as_floats(trends.monthly_revenue(clean)) == [
        (2010, 12, 54.6),
        (2011, 1, 31.01),
        (2011, 3, 42.0),
    ]
    assert [
        row[3:] for row in sorted(collect_as_floats(trends.monthly_trend(clean)))
    ] == [
        (None, 1.2836),
        (-43.21, 0.729),
        (None, 0.9874),
    ]


def test_each_line_is_rounded_before_summing(spark):
    clean_df = builders.make_clean_df(
        spark,
        [
            make_line(invoice_no=invoice_no, quantity=3, unit_price=0.145)
            for invoice_no in "12"
        ],
    )
    assert rows(kpis.total_revenue(clean_df)) == [(Decimal("0.88"),)]


def test_max_line_total_does_not_overflow(spark):
    clean_df = builders.make_clean_df(
        spark, [make_line(quantity=2**31 - 1, unit_price=9999999999.9999)]
    )
    summary = kpis.kpi_summary(clean_df).first()
    assert (
        summary.revenue
        == summary.avg_basket_value
        == Decimal("21474836469999785251.64")
    )


def test_shares_are_null_when_revenue_is_zero(spark):
    clean_df = builders.make_clean_df(spark, [make_line(unit_price=0.001)])
    assert collect_as_floats(rankings.country_share(clean_df)) == [
        ("Norvalia", 0.0, None)
    ]
    assert collect_as_floats(customers.customer_concentration(clean_df)) == [
        (0.0, 0.0, None)
    ]
    assert collect_as_floats(customers.customer_revenue_deciles(clean_df)) == [
        (1, 1, 0.0, None, None)
    ]
    assert collect_as_floats(trends.monthly_trend(clean_df)) == [
        (2024, 1, 0.0, None, None)
    ]


def test_breakdowns_sum_to_total_revenue(spark, odd_data):
    clean_df = clean_sales(read_typed_history(spark, odd_data))
    breakdowns = [
        rankings.revenue_by_country(clean_df, k=None),
        rankings.top_customers(clean_df, k=None),
        trends.monthly_revenue(clean_df),
        kpis.order_totals(clean_df),
    ]
    total = rows(kpis.total_revenue(clean_df))
    assert [rows(breakdown.agg(F.sum("revenue"))) for breakdown in breakdowns] == [
        total
    ] * 4


def test_clean_sales_is_invariant_to_duplicates_and_repartitioning(spark, odd_data):
    lines = read_typed_history(spark, odd_data)
    assert_same_rows(
        rows(clean_sales(lines.union(lines).repartition(5))), rows(clean_sales(lines))
    )
