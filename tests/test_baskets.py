import math
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests import brute_force, builders
from tests.builders import make_line
from tests.comparing import assert_same_rows, rows
from tillroll import workspace
from tillroll.operators import graph, pairs, similarity
from tillroll.operators.baskets import Baskets, count_co_purchases
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.similarity import (
    MISS_RATE,
    compute_num_bands,
    choose_band_length,
    similar_customers,
)
from tillroll.plans import baskets as basket_queries
from tillroll.plans import customers as customer_queries


def make_basket_sales(spark, baskets):
    """Build a sales DataFrame with a separate invoice and customer for each basket of stock codes."""
    records = [
        make_line(
            invoice_no=str(basket_id), customer_id=float(basket_id), stock_code=code
        )
        for basket_id, codes in enumerate(baskets)
        for code in codes
    ]
    return builders.make_typed_df(spark, records)


def list_scratch_tables(spark):
    return set(Path(workspace.get_scratch_root(spark)).iterdir())


def count_pairs(baskets):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


def brute_force_itemsets(baskets, min_support, prefix=()):
    counts = Counter(
        code for basket in baskets for code in basket if not prefix or code > prefix[-1]
    )
    for code, count in counts.items():
        if count >= min_support:
            if prefix:
                yield "|".join((*prefix, code)), len(prefix) + 1, count
            yield from brute_force_itemsets(
                [basket for basket in baskets if code in basket],
                min_support,
                (*prefix, code),
            )


def reference_pagerank(weights):
    nodes = sorted({node for pair in weights for node in pair})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[nodes.index(a), nodes.index(b)] = adjacency[
            nodes.index(b), nodes.index(a)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return list(zip(nodes, (adjacency > 0).sum(axis=0).tolist(), scores.tolist()))


def brute_force_similar_customers(product_sets):
    return {
        (a, b, len(product_sets[a] & product_sets[b]), jaccard)
        for a, b in combinations(
            sorted(
                customer
                for customer in product_sets
                if len(product_sets[customer]) >= 5
            ),
            2,
        )
        if (
            jaccard := len(product_sets[a] & product_sets[b])
            / len(product_sets[a] | product_sets[b])
        )
        >= 0.4
    }


@pytest.mark.parametrize("min_baskets", [1, 2, 5])
def test_pair_counts_are_exact_with_oversized_and_tiled_baskets(spark, min_baskets):
    rng = random.Random(1)
    codes = [f"P{i:02}" for i in range(40)]
    product_sets = [
        rng.sample(codes, size)
        for size in [40, 40, 30, 25, 25, 20, 9, 9, 7] + [2, 3, 4, 6] * 15
    ]
    baskets = Baskets.of(make_basket_sales(spark, product_sets), tile_size=6)
    code_by_id = dict(rows(baskets.products.select("product", "stock_code")))
    actual = [
        (*sorted((code_by_id[a], code_by_id[b])), n)
        for a, b, n in rows(count_co_purchases(baskets, min_baskets))
    ]
    assert_same_rows(
        actual,
        [
            (*pair, n)
            for pair, n in count_pairs(product_sets).items()
            if n >= min_baskets
        ],
    )


def test_oversized_basket_is_counted_without_pair_expansion(spark):
    # Expanding 200,000 stock codes would generate 20 billion pairs.
    large_df = spark.range(200_000).selectExpr(
        "'giant' AS invoice_no", "CAST(id AS string) AS stock_code"
    )
    small_df = make_basket_sales(spark, [["1", "2"]] * 4 + [["3", "4"]] * 3).select(
        *large_df.columns
    )
    assert rows(
        count_co_purchases(Baskets.of(large_df.union(small_df)), 5).select("shared")
    ) == [(5,)]


def test_itemsets_match_brute_force_on_generated_data(spark, small_data):
    baskets = list(
        brute_force.stock_codes_by(
            brute_force.load_clean_sales(small_data), "invoice_no"
        ).values()
    )
    expected = list(
        brute_force_itemsets(baskets, max(10, math.ceil(len(baskets) / 200)))
    )
    assert max(size for _, size, _ in expected) > 3
    assert_same_rows(
        rows(basket_queries.frequent_itemsets(spark, small_data)), expected
    )


def test_itemsets_at_min_support_with_edge_case_codes(spark):
    product_sets = (
        [["", "a", "A", "Ａ", "\U0001f600"]] * 7 + [["x", "y", "y"]] * 6 + [["z"]] * 87
    )
    result_df = frequent_itemsets(
        make_basket_sales(spark, [*product_sets, [None]]), min_share=0.07, min_baskets=2
    )
    assert_same_rows(
        rows(result_df), brute_force_itemsets(list(map(set, product_sets)), 7)
    )


def test_centrality_matches_reference_pagerank(spark, small_data):
    baskets = brute_force.stock_codes_by(
        brute_force.load_clean_sales(small_data), "invoice_no"
    ).values()
    expected = reference_pagerank(
        {pair: n for pair, n in count_pairs(baskets).items() if n >= 5}
    )
    assert_same_rows(
        rows(basket_queries.product_centrality(spark, small_data)),
        expected,
        tolerance=1e-8,
    )


@pytest.mark.parametrize("arcs_per_lane", [2, graph.ARCS_PER_LANE])
def test_pagerank_on_star_path_and_isolated_edge(spark, arcs_per_lane):
    weights = {
        **{(0, leaf): leaf for leaf in range(1, 9)},
        (10, 11): 5,
        (11, 12): 500,
        (12, 13): 7,
        (20, 21): 1,
    }
    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()],
        "a long, b long, weight long",
    )
    tables_before = list_scratch_tables(spark)
    scores_df = graph.pagerank(edges_df, arcs_per_lane=arcs_per_lane)
    assert_same_rows(rows(scores_df), reference_pagerank(weights), tolerance=1e-8)
    assert len(list_scratch_tables(spark) - tables_before) == 1


@pytest.mark.parametrize("edges_per_chunk", [50, graph.EDGES_PER_CHUNK])
def test_connected_components_of_chain_ring_and_star_across_partitions(
    spark, edges_per_chunk
):
    nodes = random.Random(2).sample(range(10_000), 500)
    chain = nodes[:300]
    ring = nodes[300:400]
    star = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], leaf) for leaf in star),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(
        8, xxhash64("a", "b")
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    ]
    tables_before = list_scratch_tables(spark)
    assert_same_rows(
        rows(graph.connected_components(edges_df, edges_per_chunk)), expected
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_similar_customers_has_no_false_positives_and_high_recall(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_similar_customers(
        brute_force.stock_codes_by(
            brute_force.load_clean_sales(data_dir), "customer_id"
        )
    )
    actual = rows(customer_queries.similar_customers(spark, data_dir))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0


def test_similar_customers_with_identical_and_sharded_product_sets(spark):
    product_sets = (
        [set("abcdefg")] * 3
        + [set("abcdxyz")] * 2
        + [set("abcd")] * 2
        + [set("klmnop"), set("abcuvw")]
    )
    result_df = similar_customers(make_basket_sales(spark, product_sets), shard_size=2)
    assert_same_rows(
        rows(result_df), brute_force_similar_customers(dict(enumerate(product_sets)))
    )


@pytest.mark.parametrize(("catalogue", "lengths"), [(100_000, {3}), (100, {4, 5})])
def test_band_length_increases_with_background_similarity(spark, catalogue, lengths):
    codes_df = spark.range(20_000 * 15).selectExpr(
        "id div 15 AS range_id", f"pmod(xxhash64(id), {catalogue}) AS code"
    )
    assert choose_band_length(codes_df, 20_000, 0.4) in lengths


@pytest.mark.parametrize("band_length", [3, 5, 8])
def test_band_count_meets_target_miss_rate(band_length):
    n_bands = compute_num_bands(band_length, 0.4)
    collision_counts = np.random.default_rng(0).binomial(
        n_bands, 0.4**band_length, size=10_000_000
    )
    assert (collision_counts == 0).mean() == pytest.approx(MISS_RATE, rel=0.1)


def test_prunes_candidates_that_share_only_popular_products(spark, monkeypatch):
    product_sets = [
        {"A", "B", "C", *(f"{customer_id}-{i}" for i in range(7))}
        for customer_id in range(200)
    ]
    product_sets += [
        set(map(str, codes)) for codes in (range(400), range(1000), range(300, 1300))
    ]
    original_compare = similarity._compare
    candidate_counts = []

    def count_and_compare(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(similarity, "_compare", count_and_compare)
    monkeypatch.setattr(similarity, "BUCKET_TILE_SIZE", 16)
    result_df = similar_customers(
        make_basket_sales(spark, product_sets), shard_size=500
    )
    assert_same_rows(
        rows(result_df), brute_force_similar_customers(dict(enumerate(product_sets)))
    )
    assert 2 <= sum(candidate_counts) < 500


def test_infrequent_pairs_are_filtered_before_materialization(spark):
    counts_df = count_co_purchases(
        Baskets.of(make_basket_sales(spark, ["abcdefgh", "ab", *"cdefgh"])), 2
    )
    assert rows(counts_df.select("shared")) == [(2,)]
    assert spark.read.parquet(*counts_df.inputFiles()).count() == 1


def test_pair_counts_are_exact_across_shards_and_batches(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(pairs, "GROUPS_PER_LANE", 12)
    rng = random.Random(3)
    product_sets = [["x", "y", *rng.sample("abcdefghijklmno", 3)] for _ in range(60)]
    baskets = Baskets.of(make_basket_sales(spark, product_sets))
    code_by_id = dict(rows(baskets.products.select("product", "stock_code")))
    actual = [
        (*sorted((code_by_id[a], code_by_id[b])), n)
        for a, b, n in rows(count_co_purchases(baskets, 3))
    ]
    assert_same_rows(
        actual, [(*pair, n) for pair, n in count_pairs(product_sets).items() if n >= 3]
    )


def test_prunes_pairs_with_frequency_ratio_below_min_overlap(spark):
    product_sets = [["HOT", "RARE"]] * 2 + [["HOT", "EDGE"]] * 5 + [["HOT"]] * 93
    assert rows(
        count_co_purchases(
            Baskets.of(make_basket_sales(spark, product_sets)), 2, min_overlap=0.05
        ).select("shared")
    ) == [(5,)]


def test_pagerank_shuffle_size_scales_with_nodes_not_edges(spark, monkeypatch):
    edges_df = spark.createDataFrame(
        [(*pair, 1) for pair in combinations(range(30), 2)],
        "a long, b long, weight long",
    )
    original_with_response = graph._with_response
    inflow_counts = []

    def record_inflow_count(state_df, inflows_df, damping):
        inflow_counts.append(inflows_df.count())
        return original_with_response(state_df, inflows_df, damping)

    monkeypatch.setattr(graph, "_with_response", record_inflow_count)
    scores_df = graph.pagerank(edges_df, arcs_per_lane=300)
    assert_same_rows(
        rows(scores_df), [(node, 29, 1 / 30) for node in range(30)], tolerance=1e-8
    )
    assert set(inflow_counts) == {2 * 30}
