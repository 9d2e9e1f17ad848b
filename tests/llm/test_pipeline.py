import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import generate_text, make_df
from tests.llm.test_simhash import brute_force_near_duplicates
from tillroll.llm import queries
from tillroll.workspace import materialize


def test_each_stage_transforms_the_previous_stage_output(
    spark, medium_data, tmp_path, monkeypatch
):
    docs_df = queries.read_table(spark, medium_data, "documents")
    stage_inputs = []
    near_duplicate_cols = {
        "doc_id": expr("doc_id + 1000000"),
        "text": expr("text || ' more'"),
    }
    docs_df.union(
        docs_df.filter("n_chars > 9000").withColumns(near_duplicate_cols)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    queries.read_table(spark, medium_data, "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    def capture_inputs(stage):
        def wrapper(spark, input_df, data_dir):
            assert input_df.dtypes == docs_df.dtypes
            stage_inputs.append(rows(input_df.select("doc_id", "text")))
            return stage(spark, input_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs

    toxicity_labels = dict(
        rows(queries.read_table(spark, medium_data, "labels").select("doc_id", "toxic"))
    )
    labels_before, labels_after = (
        [toxicity_labels.get(doc_id) for doc_id, _ in records]
        for records in (raw, non_toxic)
    )
    assert labels_after.count(1) <= 0.2 * labels_before.count(1)
    assert labels_after.count(0) >= 0.99 * labels_before.count(0)

    last_by_text = {
        text.encode().lower(): (doc_id, text) for doc_id, text in sorted(non_toxic)
    }
    assert_same_rows(exact_deduped, last_by_text.values())
    assert sorted(dict(near_deduped)) == sorted(
        doc_id
        for doc_id, *_, is_kept in brute_force_near_duplicates(exact_deduped)
        if is_kept
    )
    assert len(near_deduped) < len(exact_deduped) < len(non_toxic)

    assert set(mixed) < set(near_deduped)
    assert len(set(mixed)) < len(mixed)
    assert_same_rows(
        rows(encoded_df.select("doc_id", "round_trip")),
        [(doc_id, True) for doc_id, _ in mixed],
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, small_data, is_empty
):
    long_text = generate_text(1, 50_000)
    short_text = generate_text(2, 30)
    texts = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, long_text + " end"),
        (6, short_text),
        (6, short_text),
        (None, generate_text(3, 30)),
    ]
    records = [] if is_empty else [(*row, None, None, None) for row in texts]
    docs_df = make_df(
        spark,
        records,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, small_data))
        ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in rows(docs_df.select("doc_id")))
        )
    assert ids_by_stage[:3] == (
        [[]] * 3
        if is_empty
        else [[0, 1, 2, 3, 4, 5, 6, 6], [0, 2, 3, 4, 5, 6], [0, 2, 4, 6]]
    )
    assert set(ids_by_stage[3]) <= set(ids_by_stage[2])
    assert ids_by_stage[4] == ids_by_stage[3]
