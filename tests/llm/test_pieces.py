import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    make_df,
)
from tillroll.llm import piece_model, pieces, queries

MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_BYTES)
FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    "a",
    "aa",
    "the",
    "ing",
    "é",
    "==",
    "-",
    "梦",
    "😀",
    "\0",
    "</s>",
    "▁",
    "0",
]
TEXTS = st.lists(
    st.text(max_size=30)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module")
def model():
    return pieces.compile_model(MODEL_BYTES)


def make_unigram_model(byte_fallback, add_prefix):
    """Build and serialise a synthetic unigram model with Unicode normalisation."""
    proto = ModelProto()
    piece_types = ModelProto.SentencePiece
    rng = random.Random(0)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        byte_fallback,
    )
    proto.normalizer_spec.ParseFromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    )
    proto.normalizer_spec.add_dummy_prefix = add_prefix
    proto.normalizer_spec.remove_extra_whitespaces = (
        proto.normalizer_spec.escape_whitespaces
    ) = True
    proto.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for piece in "▁ a b c f i é ab bc abc ▁a ▁ab ca cab fi xa".split():
        proto.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    return proto.SerializeToString()


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_shortest_path_encoding_matches_reference_bpe(model, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_chunk_cache_is_bounded_and_does_not_affect_token_ids(model, monkeypatch):
    monkeypatch.setattr(piece_model, "MAX_SOLVED_BYTES", 5_000)
    cache_sizes = []
    for text in (generate_text(seed, 40) for seed in range(30)):
        assert model.encode(pa.array([text])).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text)
        ]
        cache_sizes.append(model.solved.nbytes + model.paths.nbytes)
    assert 2_500 < max(cache_sizes) <= 5_000


def test_encodes_long_texts_without_word_boundaries(model):
    texts = [
        "a" * 70_001,
        " " * 40_003,
        "".join(random.Random(0).choices("etaoinsr", k=80_000)),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


@pytest.mark.parametrize(
    ("byte_fallback", "add_prefix"), [(True, True), (False, False)]
)
def test_unigram_model_with_normaliser_matches_reference(byte_fallback, add_prefix):
    model_bytes = make_unigram_model(byte_fallback, add_prefix)
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "c",
        "abc",
        "x",
        " ",
        "  ",
        "\t",
        "\x01",
        "ﬁ",
        "ａ",
        "é",
        "梦",
        "ẋ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)
    ] + ["abc" * 30]
    actual = pieces.compile_model(model_bytes).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_proto=model_bytes).encode(texts)


@pytest.mark.parametrize("is_bpe", [True, False])
def test_user_defined_symbols(is_bpe):
    proto = ModelProto.FromString(
        MODEL_BYTES
        if is_bpe
        else make_unigram_model(byte_fallback=True, add_prefix=True)
    )
    # Synthetic symbols that nest, overlap, contain the word boundary marker, or would be changed by the normaliser.
    for symbol in [
        "<tool>",
        "<tool>>",
        "l><t",
        "\n",
        "\n\n",
        "\n\n\n",
        "bcab",
        "▁<tool>",
        "ａ",
        "ﬁx",
        "cxa",
    ]:
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    fragments = [
        "<tool>",
        "<to",
        "ol>",
        ">",
        "<",
        "\n",
        "a",
        "b",
        "c",
        "abc",
        " ",
        "the",
        "ﬁ",
        "ａ",
        "x",
        "\u0307",
        "梦",
    ]
    model_bytes = proto.SerializeToString()
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2_000)
    ] + ["\n" * 300]
    model = pieces.compile_model(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    actual = model.encode(pa.array(texts))
    assert actual.to_pylist() == reference.encode(texts)
    assert model.decode(actual).to_pylist() == [
        reference.decode(ids) for ids in actual.to_pylist()
    ]


def test_unigram_model_never_emits_unused_pieces():
    proto = ModelProto.FromString(
        make_unigram_model(byte_fallback=True, add_prefix=True)
    )
    proto.pieces.add(piece="abcabc", score=-0.5, type=ModelProto.SentencePiece.UNUSED)
    (token_ids,) = (
        pieces.compile_model(proto.SerializeToString())
        .encode(pa.array(["abcabc"]))
        .to_pylist()
    )
    assert token_ids == SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    ).encode("abcabc")
    assert len(proto.pieces) - 1 not in token_ids


def test_rejects_bpe_model_with_unused_pieces():
    proto = ModelProto.FromString(MODEL_BYTES)
    proto.pieces.add(piece="<tool>", type=ModelProto.SentencePiece.UNUSED)
    with pytest.raises(ValueError, match="unused"):
        pieces.compile_model(proto.SerializeToString())


def test_encodes_edge_case_rows(spark, model):
    records = [
        (1, None),
        (2, ""),
        (None, " x "),
        (3, "a▁b"),
        (3, "a▁b"),
        (4, generate_text(1, 500_000)),
    ]
    encoded = pieces.encode(make_documents_df(spark, records), model)
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), doc_id != 3)
        for doc_id, text in records
    ]
    assert rows(encoded) == [
        (doc_id, ids, len(ids), round_trip) for doc_id, ids, round_trip in expected
    ]
    assert "Exchange" not in get_physical_plan(encoded)


def test_encodes_invalid_utf8_as_replacement_character(spark, model):
    # The text intentionally contains an invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert pieces.encode(docs, model).first().token_ids == REFERENCE_TOKENIZER.encode(
        "a�b"
    )


def test_decodes_edge_case_token_ids(spark, model):
    word_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xE2>")
    sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, byte_id],
        [word_id, 0],
        [word_id, None],
        [word_id, -1],
        [word_id, 32_000],
    ]
    decoded = pieces.decode(
        make_df(
            spark, list(enumerate(sequences)), "doc_id bigint, token_ids array<int>"
        ),
        model,
    )
    assert [text for _, text in rows(decoded)] == [
        "",
        "",
        "the the",
        "the�",
        *[REFERENCE_TOKENIZER.decode([word_id, 0])] * 4,
    ]


def test_empty_table(spark, model):
    assert (
        rows(pieces.decode(pieces.encode(make_documents_df(spark, []), model), model))
        == []
    )


def test_generated_documents_match_reference_and_round_trip(spark, model, medium_data):
    texts = dict(
        rows(
            queries.read_table(spark, medium_data, "documents").select("doc_id", "text")
        )
    )
    encoded = queries.encoded_documents(spark, medium_data)
    assert dict(rows(encoded.select("doc_id", "token_ids"))) == dict(
        zip(texts, REFERENCE_TOKENIZER.encode(list(texts.values())))
    )
    assert dict(rows(pieces.decode(encoded, model))) == texts
