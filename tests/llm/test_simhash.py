import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import make_documents_df, generate_text, brute_force_components
from tillroll.llm import queries, simhash


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_duplicates(records):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in records}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = brute_force_components(fingerprints, edges)
    return [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in fingerprints
    ]


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_text(1, 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one\x0btwo",
        "É a b",
        "é a b",
        "a\xa0b c\x1cd",
        "a b c d",
    ]
    records = list(
        enumerate(
            [
                *texts,
                long_text,
                long_text + " tail",
                "x " * 70_000,
                "x x x",
                generate_text(2, 300),
            ]
        )
    )
    assert_same_rows(
        rows(simhash.find_near_duplicates(make_documents_df(spark, records))),
        brute_force_near_duplicates(records),
    )


def test_simhash_query_matches_brute_force(spark, small_data):
    expected = brute_force_near_duplicates(
        rows(
            queries.read_table(spark, small_data, "documents").select("doc_id", "text")
        )
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(rows(queries.simhash_duplicates(spark, small_data)), expected)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_segment_ring_finds_all_differences_within_max_distance(max_distance):
    ring = simhash.SegmentRing(max_distance)
    patterns = [
        bits
        for size in range(max_distance + 1)
        for bits in combinations(range(64), size)
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in patterns], np.uint64
    )
    actual = set()
    for start, mask in ring.keys:
        candidates = differences[differences.view(np.int64) & mask == 0]
        actual.update(
            candidates[ring.close(candidates, np.full(len(candidates), start))].tolist()
        )
    assert actual == set(differences.tolist())


def test_segment_chain_over_distance_bound_is_pruned_early():
    three_bits_in_third_segment = np.array([0b111 << 32], np.uint64)
    match_counts = [
        len(
            simhash.SegmentRing(3).close(three_bits_in_third_segment, np.array([start]))
        )
        for start in range(4)
    ]
    assert match_counts == [0, 0, 0, 1]


@pytest.mark.parametrize("max_distance", [3, 5])
def test_tiled_hot_buckets_and_small_batches_preserve_components(
    spark, configure, max_distance
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(3)
    nodes = {
        -(1 << 63) ^ sum(1 << bit for bit in rng.sample(range(40), max_distance + 1))
        for _ in range(300)
    }
    close_pairs = [
        (a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= max_distance
    ]
    edges_df = simhash.find_hamming_edges(
        spark.createDataFrame(zip(nodes), "node bigint"), max_distance, tile_size=40
    )
    expected = brute_force_components(nodes, close_pairs)
    assert 1 < len(set(expected.values())) < len(nodes)
    assert brute_force_components(nodes, rows(edges_df)) == expected


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 900)
    text_b = generate_text(2, 900)
    text_c = generate_text(3, 900)
    docs_df = make_documents_df(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (7, text_a + " more"),
            (5, text_b),
            (None, text_c),
            (8, None),
            (9, ""),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        rows(deduped_df.select("doc_id", "text")),
        [(5, text_a), (5, text_b), (None, text_c), (8, None)],
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).count() == 0
