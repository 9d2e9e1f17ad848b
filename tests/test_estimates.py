import math

import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, rows
from tillroll.operators.estimates import sample_orders
from tillroll.plans import estimates
from tillroll.plans.inputs import read_typed_history

NULL_SENTINEL = "<null>"


@pytest.fixture(scope="module", params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean(data_dir):
    return brute_force.load_clean_sales(data_dir).fillna(
        {"country": NULL_SENTINEL, "invoice_no": NULL_SENTINEL}
    )


def fill_null(value):
    return NULL_SENTINEL if value is None else value


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_counts(spark, data_dir, clean):
    groups = {
        ("all", NULL_SENTINEL): clean,
        **{("country", country): lines for country, lines in clean.groupby("country")},
    }
    estimated = rows(estimates.approx_distinct_counts(spark, data_dir))
    actual = {
        (level, fill_null(country)): counts for level, country, *counts in estimated
    }
    assert actual == {
        key: approx_count(
            lines[["invoice_no", "customer_id", "stock_code"]]
            .nunique(dropna=False)
            .tolist()
        )
        for key, lines in groups.items()
    }


def test_customer_reach(spark, data_dir, clean):
    exact = clean.groupby(["stock_code", "year"])[["month", "customer_id"]].nunique()
    estimated = rows(estimates.approx_customer_reach(spark, data_dir))
    actual = {
        (code, year): (months, buyers) for code, year, months, buyers in estimated
    }
    assert actual == {
        key: (months, approx_count(buyers))
        for key, months, buyers in exact.itertuples()
    }


def test_basket_quantiles(spark, data_dir, clean):
    order_totals = clean.groupby(["country", "invoice_no"]).line_total.sum().round(2)
    actual = rows(estimates.approx_basket_quantiles(spark, data_dir))
    assert len(actual) == clean.country.nunique()
    for country, n_orders, *quantiles in actual:
        values = sorted(order_totals[fill_null(country)])
        assert n_orders == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low, high = (
                values[math.ceil((probability + margin) * n_orders) - 1]
                for margin in (-0.005, 0.005)
            )
            assert low <= estimate <= high


def test_invoice_sample_keeps_all_lines_of_ten_percent_of_orders(
    spark, data_dir, clean
):
    orders = clean.groupby("invoice_no").agg(
        {"customer_id": "size", "quantity": "sum", "line_total": "sum"}
    )
    sampled = [
        (fill_null(invoice), *totals)
        for invoice, *totals in rows(estimates.invoice_sample(spark, data_dir))
    ]
    assert abs(len(sampled) - len(orders) / 10) <= 1.5 * math.sqrt(len(orders))
    assert_same_rows(
        sampled,
        orders.loc[pd.Index(row[0] for row in sampled)].itertuples(),
        tolerance=1e-9,
    )


def test_order_sampling_is_independent_of_other_rows(spark, small_data):
    lines = read_typed_history(spark, small_data)

    def sample_invoices(df, fraction):
        return set(rows(sample_orders(df, fraction).select("invoice_no")))

    assert (
        sample_invoices(lines.where("quantity > 20").repartition(3), 0.1)
        < sample_invoices(lines, 0.1)
        < sample_invoices(lines, 0.5)
    )
    assert sample_invoices(lines, 1.0) == set(rows(lines.select("invoice_no")))
