import hashlib
import random
from collections import defaultdict

import duckdb

from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import make_documents_df, generate_text
from tillroll.llm import exact_dedup, queries


def brute_force_exact_duplicates(records):
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_identity_distinguishes_texts_with_multiple_levels_and_skewed_blocks(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aAb", [8, 8, 1], k=rng.randrange(24))) for _ in range(400)
    ]
    texts += [
        None,
        "",
        "É",
        "é",
        "İ",
        "i",
        "aaa\0",
        "ß" * 5,
        "a" * 3,
        "a" * 6,
        "a" * 12,
        "abcdef",
        "defabc",
    ]
    records = list(enumerate(texts))
    actual = rows(
        exact_dedup.find_exact_duplicates(
            make_documents_df(spark, records), block_bytes=3
        )
    )
    assert_same_rows(
        [row[:-1] for row in actual], brute_force_exact_duplicates(records)
    )
    assert len({identity for *_, identity in actual}) == len(
        {digest for *_, digest, _ in actual}
    )


def test_bucket_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "N_BUCKETS", 2)
    records = list(enumerate(f"{i % 37:04}" for i in range(100)))
    result = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, records), block_bytes=2
    )
    assert_same_rows(
        rows(result.drop("identity")), brute_force_exact_duplicates(records)
    )


def test_compares_long_texts_without_truncation(spark):
    text = generate_text(1, 200_000)
    records = [(1, text + "x"), (2, text.upper() + "X"), (3, text + "y")]
    result = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, records), block_bytes=1 << 18
    )
    assert_same_rows(
        rows(result.drop("identity")), brute_force_exact_duplicates(records)
    )


def test_handles_null_and_duplicate_ids(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (2, "c"),
            (None, "B"),
            (None, "d"),
            (3, None),
            (4, ""),
        ],
    )
    assert_same_rows(
        rows(
            exact_dedup.find_exact_duplicates(docs).select(
                "doc_id", "keep_id", "group_size", "kept"
            )
        ),
        [(1, 1, 2, True)] * 2
        + [(2, 2, 2, True), (2, 2, 1, True), (None, 2, 2, False), (None, None, 1, True)]
        + [(3, 4, 2, False), (4, 4, 2, True)],
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        rows(deduplicated.select("doc_id", "text")),
        [(1, "a"), (2, "b"), (2, "c"), (None, "d"), (4, "")],
    )


def test_empty_table(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, small_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(rows(queries.exact_duplicates(spark, small_data)), expected)
