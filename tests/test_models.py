"""Test that the models outperform simple baselines on held-out sales data."""

import random
import string
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, builders
from tests.builders import make_line
from tests.comparing import assert_same_rows, rows
from tillroll.models import (
    anomalies,
    categories,
    communities,
    customer_outlook,
    forecasts,
    recommendations,
)
from tillroll.plans import named_queries, predictions

CUTOFF = pd.Timestamp(predictions.CUTOFF)
# Maps each predictive query to the number of leading columns that do not depend on post-cutoff data.
PREDICTIVE_MODELS = {
    "repeat_purchase_model": 2,
    "customer_value_forecast": 2,
    "revenue_forecast": 3,
    "product_demand_forecast": 3,
    "product_recommendations": 4,
}
MODELS = [
    *PREDICTIVE_MODELS,
    "customer_segments",
    "invoice_anomalies",
    "product_categories",
]


@pytest.fixture(scope="module")
def dated(medium_data):
    return brute_force.load_clean_sales(medium_data).dropna(subset="invoice_ts")


@pytest.fixture(scope="module")
def result(spark, medium_data):
    cache = {}

    def get_result(name):
        if name not in cache:
            cache[name] = named_queries()[name](spark, medium_data).toPandas()
        return cache[name]

    return get_result


def between(lines, start, days):
    return lines[
        lines.invoice_ts.between(
            start, start + pd.Timedelta(days=days), inclusive="left"
        )
    ]


def test_segments_have_low_within_cluster_variance(result, dated):
    customers = result("customer_segments")
    features = np.log1p(customers[["recency_days", "n_orders", "revenue"]])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers.segment).transform("mean")
    assert sorted(customers.customer_id) == sorted(set(dated.customer_id))
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.3 * (features**2).sum().sum()


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(result, dated):
    customers = result("repeat_purchase_model")
    assert sorted(customers.customer_id) == sorted(
        set(dated[dated.invoice_ts < CUTOFF].customer_id)
    )
    assert customers.bought_again.equals(
        customers.customer_id.isin(between(dated, CUTOFF, 90).customer_id)
    )
    negative_scores, positive_scores = (
        group.probability.to_numpy() for _, group in customers.groupby("bought_again")
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.75
    assert customers.probability.mean() == pytest.approx(
        customers.bought_again.mean(), abs=0.1
    )


def test_customer_value_forecast_tracks_actual_ranking_and_total(result, dated):
    customers = result("customer_value_forecast").set_index("customer_id")
    actual = (
        between(dated, CUTOFF, 90)
        .groupby("customer_id")
        .line_total.sum()
        .reindex(customers.index, fill_value=0)
    )
    assert np.allclose(customers.actual_revenue, actual)
    assert (
        customers.predicted_revenue.rank().corr(customers.actual_revenue.rank()) >= 0.4
    )
    assert 0.7 <= customers.predicted_revenue.sum() / actual.sum() <= 1.4


def test_revenue_forecast_beats_recent_mean_baseline(result, dated):
    cutoff = pd.Timestamp(predictions.CUTOFF_MONDAY)
    forecast = result("revenue_forecast")
    known_country_sales = dated[
        dated.country.isin(dated[dated.invoice_ts < cutoff].country)
    ]
    weekly_totals = forecast.groupby("week_start")[
        ["forecast_revenue", "actual_revenue"]
    ].sum()
    assert len(forecast) == 13 * known_country_sales.country.nunique(dropna=False)
    actual = np.array(
        [
            between(known_country_sales, pd.Timestamp(week), 7).line_total.sum()
            for week in weekly_totals.index
        ]
    )
    assert np.allclose(weekly_totals.actual_revenue, actual)
    recent_mean = (
        between(dated, cutoff - pd.Timedelta(weeks=13), 91).line_total.sum() / 13
    )
    assert (
        np.abs(weekly_totals.forecast_revenue - actual).sum()
        < 0.7 * np.abs(recent_mean - actual).sum()
    )


def test_demand_forecast_beats_last_month_baseline(result, dated):
    forecast = result("product_demand_forecast")
    units_sold = (
        dated[dated.year == 2024].groupby(["stock_code", "month"]).quantity.sum()
    )
    assert len(forecast) == 3 * dated[dated.invoice_ts < CUTOFF].stock_code.nunique()
    actual = np.array(
        [
            units_sold.get((row.stock_code, row.month_start.month), 0)
            for row in forecast.itertuples()
        ]
    )
    assert (forecast.actual_units == actual).all()
    august_units = [units_sold.get((code, 8), 0) for code in forecast.stock_code]
    assert (
        np.abs(forecast.forecast_units - actual).sum()
        < 0.9 * np.abs(august_units - actual).sum()
    )


def test_recommendations_beat_popularity_baseline(result, dated):
    past_purchases = brute_force.stock_codes_by(
        dated[dated.invoice_ts < CUTOFF], "customer_id"
    )
    holdout_purchases = brute_force.stock_codes_by(
        dated[dated.invoice_ts >= CUTOFF], "customer_id"
    )
    buyer_counts = Counter(code for codes in past_purchases.values() for code in codes)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    recs_by_customer = (
        result("product_recommendations").sort_values("rank").groupby("customer_id")
    )
    assert set(recs_by_customer.groups) == set(past_purchases)

    hits = baseline_hits = 0
    for customer, recs in recs_by_customer:
        assert (
            recs["rank"].tolist() == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert (
            len(set(recs.stock_code) & set(buyer_counts) - past_purchases[customer])
            == 10
        )
        hits += len(set(recs.stock_code) & holdout_purchases.get(customer, set()))
        baseline_recs = [
            code for code in popular_codes if code not in past_purchases[customer]
        ][:10]
        baseline_hits += len(
            set(baseline_recs) & holdout_purchases.get(customer, set())
        )
    assert hits > 1.2 * baseline_hits


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, odd_data):
    lines = brute_force.load_clean_sales(odd_data)
    past_purchases = brute_force.stock_codes_by(
        lines[lines.invoice_ts < CUTOFF], "customer_id"
    )
    catalogue = set().union(*past_purchases.values())
    rec_counts = Counter(
        row[0] for row in rows(predictions.product_recommendations(spark, odd_data))
    )
    assert rec_counts == Counter(
        {
            customer: min(10, len(catalogue - codes))
            for customer, codes in past_purchases.items()
        }
    )


@pytest.mark.parametrize("name", PREDICTIVE_MODELS)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, result, medium_data, tmp_path, name
):
    cutoff = str(
        predictions.CUTOFF_MONDAY if name == "revenue_forecast" else predictions.CUTOFF
    )
    history = brute_force.table(medium_data, "invoice_lines")
    training_records = [
        record for record in history if (record["invoice_date"] or "") < cutoff
    ]
    synthetic_holdout = [
        {**record, "invoice_date": f"{cutoff} 00:00:00", "quantity": 500}
        for record in training_records[:300]
    ]
    data_dir = builders.write_tables(
        tmp_path, invoice_lines=training_records + synthetic_holdout
    )
    actual = named_queries()[name](spark, data_dir).toPandas()
    assert_same_rows(
        *(
            pdf.iloc[:, : PREDICTIVE_MODELS[name]].itertuples(index=False)
            for pdf in (actual, result(name))
        )
    )


@pytest.mark.parametrize("history", ["odd", "one line", "all alike"])
@pytest.mark.parametrize("name", MODELS)
def test_outputs_are_finite_for_sparse_or_edge_case_history(
    spark, odd_data, tmp_path, name, history
):
    ids = range(1 if history == "one line" else 40)
    uniform_lines = [make_line(customer_id=float(i), invoice_no=str(i)) for i in ids]
    data_dir = (
        odd_data
        if history == "odd"
        else builders.write_tables(tmp_path, invoice_lines=uniform_lines)
    )
    pdf = named_queries()[name](spark, data_dir).toPandas()
    assert np.isfinite(pdf.select_dtypes("number")).all().all()
    assert len(pdf) or (name == "product_recommendations" and history != "odd")


def test_constant_revenue_produces_constant_forecast(spark):
    cutoff = date(2024, 9, 2)
    weekly_lines = [
        make_line(
            invoice_date=f"{cutoff - timedelta(weeks=weeks_ago)} 09:00:00",
            unit_price=50.0,
        )
        for weeks_ago in range(1, 21)
    ]
    forecast = forecasts.revenue_forecast(
        builders.make_clean_df(spark, weekly_lines), cutoff, weeks=3
    )
    assert (
        rows(forecast.select("forecast_revenue", "actual_revenue")) == [(50.0, 0)] * 3
    )


def test_revenue_forecast_is_robust_to_single_outlier_order(spark):
    cutoff = date(2024, 9, 2)
    daily_lines = [
        make_line(invoice_date=f"{cutoff - timedelta(days=days_ago)} 09:00:00")
        for days_ago in range(1, 701)
    ]
    outlier_lines = [
        make_line(invoice_date="2024-05-05 10:00:00", stock_code=str(i))
        for i in range(350)
    ]
    forecast = forecasts.revenue_forecast(
        builders.make_clean_df(spark, daily_lines + outlier_lines), cutoff
    )
    assert [row.forecast_revenue for row in forecast.collect()] == pytest.approx(
        [7] * 13, rel=0.1
    )


def test_revenue_forecast_preserves_annual_seasonal_peak(spark):
    cutoff = date(2024, 9, 2)
    daily_lines = [
        make_line(invoice_date=f"{cutoff - timedelta(days=days_ago)} 09:00:00")
        for days_ago in range(1, 743)
    ]
    peak_days = ["2022-10-19 10:00:00", "2023-10-18 10:00:00"]
    peak_lines = [
        make_line(invoice_date=day, stock_code=str(i))
        for day in peak_days
        for i in range(350)
    ]
    forecast = forecasts.revenue_forecast(
        builders.make_clean_df(spark, daily_lines + peak_lines), cutoff
    )
    assert sum(row.forecast_revenue for row in forecast.collect()) == pytest.approx(
        13 * 7 + 350, rel=0.01
    )


def test_repeat_purchase_model_learns_from_small_training_set(spark):
    cutoff = predictions.CUTOFF
    purchases = {
        1: range(5, 170, 20),
        2: range(9, 170, 30),
        3: range(2, 170, 15),
        4: [150],
        5: [160, 170],
        6: [120],
    }
    lines = [
        make_line(
            customer_id=float(customer),
            invoice_date=f"{cutoff - timedelta(days=days_ago)} 09:00:00",
        )
        for customer, day_offsets in purchases.items()
        for days_ago in day_offsets
    ]
    predictions_df = customer_outlook.repeat_purchase_model(
        builders.make_clean_df(spark, lines), cutoff
    )
    probabilities = [probability for _, probability, _ in sorted(rows(predictions_df))]
    assert min(probabilities[:3]) > max(probabilities[3:])


def test_anomalies_are_scored_against_per_customer_baseline(spark):
    rng = random.Random(3)
    lines = [
        make_line(
            customer_id=float(customer),
            invoice_no=f"{customer}-{order}",
            quantity=base_quantity + rng.randrange(base_quantity),
        )
        for customer, base_quantity in enumerate([2] * 10 + [400] * 2)
        for order in range(20)
    ]
    # The same quantity is an outlier for a retail customer but normal for a wholesaler.
    lines.append(make_line(customer_id=0.0, invoice_no="slip", quantity=500))
    lines.append(make_line(customer_id=11.0, invoice_no="fine", quantity=500))
    ranked = (
        anomalies.invoice_anomalies(builders.make_clean_df(spark, lines))
        .sort("rank")
        .toPandas()
        .set_index("invoice_no")
    )
    assert (
        ranked["rank"].tolist() == list(range(1, len(lines) + 1))
        and ranked.score.is_monotonic_decreasing
    )
    assert ranked.index[0] == "slip" and ranked.reason["slip"] in (
        "high_quantity",
        "high_value",
    )
    assert ranked.score["fine"] < 1 and ranked.usual_revenue["slip"] < 5


def test_categories_group_co_purchased_products_and_ignore_colours(spark):
    rng = random.Random(4)
    noun_groups = [
        ["LADLE", "WHISK", "SIEVE"],
        ["TROWEL", "RAKE", "HOSE"],
        ["KITE", "PUPPET", "JIGSAW"],
    ]
    product_groups = [
        [
            f"{colour} {noun}"
            for noun in nouns
            for colour in ("RED", "TEAL", "SAND", "PLUM")
        ]
        for nouns in noun_groups
    ]
    lines = [
        make_line(invoice_no=str(order), stock_code=name, description=name)
        for order in range(150)
        for name in [
            *rng.sample(product_groups[order % 3], 4),
            rng.choice(rng.choice(product_groups)),
        ]
    ]
    lines.append(
        make_line(invoice_no="new", stock_code="NEW", description="Moss whisk")
    )
    lines.append(make_line(invoice_no=None, stock_code=None))
    products = categories.categorise_products(builders.make_clean_df(spark, lines))

    category_by_code = dict(rows(products.select("stock_code", "category")))
    assert [
        len({category_by_code[name] for name in group}) for group in product_groups
    ] == [1, 1, 1]
    assert all(
        noun.lower() in category_by_code[group[0]]
        for nouns, group in zip(noun_groups, product_groups)
        for noun in nouns
    )
    assert (category_by_code["NEW"], category_by_code[None]) == (
        category_by_code["RED LADLE"],
        None,
    )
    report = categories.revenue_by_category(products).collect()
    assert (len(report), sum(row.revenue for row in report)) == (
        4,
        len({tuple(record.values()) for record in lines}),
    )


def test_categories_recover_all_product_groups_in_large_catalogue(spark):
    rng = random.Random(5)
    vocabularies = [
        ["".join(rng.choices(string.ascii_uppercase, k=9)) for _ in range(36)]
        for _ in range(60)
    ]
    product_groups = [
        [
            f"{rng.choice(['RED', 'TEAL', 'SAND'])} {words[index - 1]} {word}"
            for index, word in enumerate(words)
        ]
        for words in vocabularies
    ]
    lines = [
        make_line(invoice_no=str(order), stock_code=name, description=name)
        for order in range(3000)
        for name in [
            *rng.sample(product_groups[order % 60], 9),
            rng.choice(rng.choice(product_groups)),
        ]
    ]
    category_by_code = dict(
        rows(
            categories.categorise_products(builders.make_clean_df(spark, lines)).select(
                "stock_code", "category"
            )
        )
    )
    assert [
        len({category_by_code[name] for name in group}) for group in product_groups
    ] == [1] * 60
    assert len(set(category_by_code.values()) - {None}) == 60


def test_rule_scores_are_consistent_across_execution_paths(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CODES_PER_TASK", 2)
    monkeypatch.setattr(recommendations, "MAX_BROADCAST_RULES", 8)
    purchase_rows = [
        (customer, code, 1)
        for customer, codes in {1: "A", 2: "AB", 3: "ABC"}.items()
        for code in codes
    ]
    purchases_df = spark.createDataFrame(
        purchase_rows, "customer_id long, stock_code string, n_lines long"
    )
    rule_rows = [("A", "B", 4, 2), ("A", "D", 4, 1), ("A", "C", 4, 1), ("B", "D", 2, 1)]
    rules_df = spark.createDataFrame(
        rule_rows, "stock_code string, partner string, n_baskets long, shared long"
    )
    recs_df = recommendations._recommend_by_rules(
        purchases_df.union(spark.createDataFrame([(4, "D", 1)], purchases_df.schema)),
        rules_df,
        2,
    )
    assert_same_rows(
        rows(recs_df),
        [
            (1, 1, "B", 0.346574),
            (1, 2, "C", 0.173287),
            (2, 1, "D", 0.519861),
            (2, 2, "C", 0.173287),
            (3, 1, "D", 0.519861),
        ],
    )


def test_word_graph_contracts_as_communities_merge(spark, monkeypatch):
    clique_edges = [
        (a, b, 1.0) for a in range(48) for b in range(48) if a != b and a // 8 == b // 8
    ]
    find_strongest_edges = communities._strongest_bonds
    edge_counts = []

    def record_edge_count(graph, *args):
        edge_counts.append(graph.count())
        return find_strongest_edges(graph, *args)

    monkeypatch.setattr(communities, "_strongest_bonds", record_edge_count)
    communities_df = communities.find_communities(
        spark.createDataFrame(clique_edges, "a long, b long, weight double")
    )
    assert_same_rows(
        rows(communities_df.select("node", "community")),
        [(node, node // 8 * 8) for node in range(48)],
    )
    assert edge_counts == [336, 6]
