"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model file is compiled once and the result is serialised with the tasks, so executors need
neither the file nor the SentencePiece library. No shuffle is required.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillroll.llm.documents import sanitise_utf8
from tillroll.llm.piece_model import MergeFilter, PieceTransducer
from tillroll.llm.tasks import slice_by_size
from tillroll.llm.transducers import LongestMatchRewriter, WhitespaceNormaliser

WORD_BOUNDARY_MARKER = "▁"
# In a unigram model, an unknown character scores this much lower than the rarest piece.
UNKNOWN_PENALTY = 10.0
# In a unigram model, a user-defined symbol scores this much for each byte after the first.
SYMBOL_BONUS = 0.1


def compile_model(model_bytes: bytes) -> PieceTransducer:
    """Compile the normaliser, pieces and byte fallback of a BPE or unigram model.

    User-defined symbols pass through the normaliser unchanged. BPE keeps their leftmost-longest
    matches intact and never merges them; a unigram model scores them above all other pieces.
    """
    model = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    spec = model.normalizer_spec
    is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
    if model.trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("Only BPE and unigram models can be compiled.")
    if is_bpe and any(piece.type == piece_types.UNUSED for piece in model.pieces):
        raise ValueError("BPE models with unused pieces cannot be compiled.")
    if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError("Only models that mark the starts of words can be compiled.")

    unknown_id = next(
        piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.UNKNOWN
    )
    pieces, symbols, fallback, surfaces = (
        {},
        {},
        np.full(256, unknown_id),
        [b""] * len(model.pieces),
    )
    surfaces[unknown_id] = model.trainer_spec.unk_surface.encode()
    for piece_id, piece in enumerate(model.pieces):
        piece_text = piece.piece.replace(WORD_BOUNDARY_MARKER, " ")
        if piece.type in (
            piece_types.NORMAL,
            piece_types.USER_DEFINED,
            piece_types.UNUSED,
        ):
            surfaces[piece_id] = piece_text.encode()
        if piece.type == piece_types.NORMAL:
            pieces[piece_id] = piece_text
        elif piece.type == piece_types.USER_DEFINED:
            symbols[piece_id] = piece_text
        elif piece.type == piece_types.BYTE:
            surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
            fallback[ord(surfaces[piece_id])] = piece_id
    scores = {piece: model.pieces[piece_id].score for piece_id, piece in pieces.items()}

    weights = np.zeros(len(model.pieces))
    merges = None
    if is_bpe:
        # Drop unreachable pieces: BPE can only emit a piece if its own characters merge into it.
        unpruned_merges = MergeFilter(pieces, scores)
        pieces = {
            piece_id: piece
            for piece_id, piece in pieces.items()
            if unpruned_merges.history(piece)[-1][0] == piece
        }
        merges = MergeFilter(pieces, scores)
        # Square the length so that a symbol has a lower weight than any split of it into shorter symbols.
        weights[list(symbols)] = [-(len(symbol) ** 2) for symbol in symbols.values()]
    else:
        weights[:] = UNKNOWN_PENALTY - min(scores.values())
        weights[list(pieces)] = [-scores[piece] for piece in pieces.values()]
        weights[list(symbols)] = [
            -SYMBOL_BONUS * (len(symbol.encode()) - 1) for symbol in symbols.values()
        ]

    rewriter = LongestMatchRewriter(
        _build_rewrite_rules(model, tuple(symbols.values()))
    )
    normaliser = rewriter, WhitespaceNormaliser(
        spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )
    strips_prefix = spec.add_dummy_prefix or spec.remove_extra_whitespaces
    frozen = symbols if is_bpe else ()
    return PieceTransducer(
        normaliser,
        pieces | symbols,
        weights,
        merges,
        fallback,
        unknown_id,
        surfaces,
        strips_prefix,
        frozen,
    )


def encode(
    docs: DataFrame,
    model: PieceTransducer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each row's text, returning the id, ``token_ids``, ``n_tokens`` and a ``round_trip`` flag.

    Token ids match SentencePiece's output. Strings such as ``</s>`` are treated as ordinary text. Null
    text is treated as empty and has no tokens, invalid UTF-8 is replaced with U+FFFD, and texts are
    not truncated. ``round_trip`` is true if the tokens decode back to the text. It is false only where
    the model is lossy, as with the word boundary marker U+2581, which decodes to a space. Document ids
    are passed through, so they may be null or duplicated. Other columns are ignored, and empty input
    produces no rows.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["text"])):
                texts = batch["text"][row_slice]
                ids = model.encode(texts)
                columns = [
                    batch["id"][row_slice],
                    ids,
                    pc.list_value_length(ids),
                    pc.equal(model.decode(ids), texts),
                ]
                yield pa.record_batch(
                    columns, [id_col, "token_ids", "n_tokens", "round_trip"]
                )

    texts = docs.select(col(id_col).alias("id"), sanitise_utf8(text_col).alias("text"))
    columns_ddl = "token_ids array<int>, n_tokens int, round_trip boolean"
    return texts.mapInArrow(encode_batches, _schema_with_id(docs, id_col, columns_ddl))


def decode(
    encoded: DataFrame,
    model: PieceTransducer,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, returning the id and the decoded ``text``.

    A null or empty list decodes to an empty string, and control tokens produce no output. Null or
    out-of-range token ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(pc.list_value_length(batch["ids"])):
                yield pa.record_batch(
                    [batch["id"][row_slice], model.decode(batch["ids"][row_slice])],
                    [id_col, "text"],
                )

    ids = encoded.select(col(id_col).alias("id"), col(ids_col).alias("ids"))
    return ids.mapInArrow(
        decode_batches, _schema_with_id(encoded, id_col, "text string")
    )


def _build_rewrite_rules(model: ModelProto, symbols: tuple[str, ...]) -> dict[str, str]:
    """Build the normalisation rules. A user-defined symbol maps to itself and overrides rules that start with it."""
    rules = {WORD_BOUNDARY_MARKER: " "}
    if model.normalizer_spec.precompiled_charsmap:
        charsmap = sentencepiece.SentencePieceNormalizer(
            model_proto=model.SerializeToString()
        ).decompile()
        rules |= {
            source: target.replace(WORD_BOUNDARY_MARKER, " ")
            for source, target in charsmap
            if not source.startswith(symbols)
        }
        rules |= {symbol: symbol for symbol in symbols if " " not in symbol}
    return rules


def _schema_with_id(df: DataFrame, id_col: str, columns_ddl: str) -> StructType:
    return StructType([*df.select(id_col).schema, *StructType.fromDDL(columns_ddl)])
