import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import brute_force_components, make_df
from tillroll.llm import embedding_dedup
from tillroll.llm.embedding_dedup import RECALL, find_near_duplicate_vectors
from tillroll.llm.projections import HashTables


def make_vectors_df(spark, records, element_type="float"):
    return make_df(spark, records, f"vec_id bigint, embedding array<{element_type}>")


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_near_duplicates(vectors):
    unit_vectors = l2_normalise(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = brute_force_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_chains_duplicates_and_dense_cluster_match_brute_force(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIZES", (32, 32))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rng = np.random.default_rng(0)
    base = l2_normalise(rng.standard_normal((200, 64)))
    chain = [base[:10]]
    for _ in range(4):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    cluster = [
        make_vectors_at_cosine(np.repeat(base[20:21], 60, axis=0), cosine, rng)
        for cosine in (0.999, 0.995, 0.985)
    ]
    duplicates = np.repeat(np.vstack([base[30:32], cluster[0][:1]]), 20, axis=0)
    vectors = np.vstack(
        [
            base,
            *chain[1:],
            *cluster,
            duplicates,
            make_vectors_at_cosine(base[40:80], 0.9499, rng),
        ]
    ).astype(np.float32)
    result = find_near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(vectors.tolist())))
    )
    assert_same_rows(rows(result), brute_force_near_duplicates(vectors))


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    # Pairwise comparison of 100,000 vectors would compute five billion cosine similarities per hash table.
    embedding_expr = "transform(sequence(1, 16), place -> 1 + pmod(xxhash64(id, place), 1000) / 4000)"
    result = find_near_duplicate_vectors(
        spark.range(100_000).selectExpr(
            "id AS vec_id", f"{embedding_expr} AS embedding"
        )
    )
    assert rows(result.groupBy("n_links", "component_id").count()) == [
        (99_999, 0, 100_000)
    ]


def test_recall_just_above_the_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = l2_normalise(rng.standard_normal((1500, 64)))
    vectors = np.vstack([vectors, make_vectors_at_cosine(vectors, 0.9501, rng)])
    result = find_near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(vectors.tolist())), "double")
    )
    link_counts = [n_links for _, n_links, _, _ in rows(result)]
    assert max(link_counts) == 1
    assert sum(link_counts) >= 0.99 * len(vectors)


@pytest.mark.parametrize("n_vectors", [0, 10**5, 10**10])
def test_hash_tables_maintain_recall_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(2)
    hash_tables = HashTables.sized_for(n_vectors, 0.95, RECALL)
    vectors = l2_normalise(rng.standard_normal((3000, 64)))
    shares_bucket = (
        hash_tables.buckets(vectors)
        == hash_tables.buckets(make_vectors_at_cosine(vectors, 0.95, rng))
    ).any(axis=1)
    assert shares_bucket.mean() >= 0.995


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    records = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    records += [
        (23, [-1.0, -1.0]),
        (30, [0.0, 5.0]),
        (30, [0.0, 5.0]),
        (None, [-0.0, 5.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 23]
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
    ]
    assert_same_rows(
        rows(find_near_duplicate_vectors(make_vectors_df(spark, records, "double"))),
        expected,
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).count() == 0
