"""A SentencePiece model as a weighted transducer in the tropical semiring.

The normaliser, the piece trie and the byte fallback are composed with a text to form a lattice.
The encoding is the path with the lowest total weight. In a unigram model, a piece's weight is its
negated score. A BPE model is also composed with a merge filter, whose state is the previous piece
and which assigns infinite weight to any piece that cannot follow it under BPE. Exactly one path
then has finite weight, and it is the BPE encoding (Berglund and van der Merwe 2023).
"""

import math
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.transducers import (
    NO_LABEL,
    LongestMatchRewriter,
    WhitespaceNormaliser,
    Strings,
    Trie,
    sort_matches,
)

# Chunks up to this many bytes use a vectorised search; longer ones are searched individually, in windows.
SHORT_CHUNK = 48
WINDOW = 1 << 15
MAX_CACHED_PAIRS = 400_000
# A task clears its cache of chunks and their shortest paths once it exceeds this size.
MAX_SOLVED_BYTES = 8 << 20


class MergeFilter(dict):
    """Lazily computed transition weights between BPE pieces, keyed by ``previous << 32 | next``."""

    def __init__(self, pieces: dict[int, str], scores: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        self.scores = scores
        self.histories = {}

    def __missing__(self, pair: int) -> float:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        left = self.pieces.get(pair >> 32)
        right = self.pieces.get(pair & 0xFFFFFFFF)
        weight = self[pair] = (
            math.inf if left and right and self._merges_across(left, right) else 0.0
        )
        return weight

    def history(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on a piece in isolation and return (first symbol, last symbol, next merge score) for each stage."""
        if piece not in self.histories:
            symbols = list(piece)
            stages = self.histories.setdefault(piece, [])
            while True:
                scores = [
                    self.scores.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                stages.append(
                    (
                        symbols[0],
                        symbols[-1],
                        best_score := max(scores, default=-math.inf),
                    )
                )
                if best_score == -math.inf:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return self.histories[piece]

    def _merges_across(self, left: str, right: str) -> bool:
        """Return whether BPE would merge across the boundary between two pieces.

        Both merge histories are replayed highest score first, with ties going to the leftmost merge.
        """
        left_history = iter(self.history(left))
        right_history = iter(self.history(right))
        (_, last, left_score), (first, _, right_score) = next(left_history), next(
            right_history
        )
        while True:
            boundary_score = self.scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return True
            if right_score > left_score:
                first, _, right_score = next(right_history)
            elif left_score > -math.inf:
                _, last, left_score = next(left_history)
            else:
                return False


class PieceTransducer:
    """Encodes text as piece ids and decodes them. Word boundaries are always represented as spaces.

    ``pieces`` maps the ids available for segmentation to their strings. ``weights`` and ``surfaces``
    hold each id's weight and decoded bytes, and ``fallback`` holds the id for each byte of an
    out-of-vocabulary character. No piece may cross the boundary of a ``frozen`` piece.
    """

    def __init__(
        self,
        normaliser: tuple[LongestMatchRewriter, WhitespaceNormaliser],
        pieces: dict[int, str],
        weights: np.ndarray,
        merges: MergeFilter | None,
        fallback: np.ndarray,
        unknown_id: int,
        surfaces: list[bytes],
        strips_prefix: bool,
        frozen: Collection[int] = (),
    ):
        self.normaliser = normaliser
        self.weights = weights
        self.merges = merges
        self.fallback = fallback
        self.unknown = unknown_id
        self.strips_prefix = strips_prefix
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.trie = Trie(
            {piece.encode(): piece_id for piece_id, piece in pieces.items()}
        )
        self.characters = Trie(
            {
                piece.encode(): piece_id
                for piece_id, piece in pieces.items()
                if len(piece) == 1
            }
        )
        self.frozen = (
            Trie({pieces[piece_id].encode(): piece_id for piece_id in frozen})
            if frozen
            else None
        )
        # It is safe to split between two characters if no piece contains the byte pair at their boundary.
        self.breaks = np.ones((256, 256), bool)
        self.breaks[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, pieces.values()):
            self.breaks[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids on each text's shortest path. Chunks between split points are deduplicated first."""
        normalised = Strings.of(texts)
        for step in self.normaliser:
            normalised = step(normalised)
        data, offsets = normalised
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.breaks.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        if self.frozen is not None:
            for start, end, _ in self.frozen.scan(normalised):
                is_boundary[start] = is_boundary[end] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = Strings(data, chunk_offsets).to_arrow().dictionary_encode()
        paths = self._shortest_paths(chunks.dictionary).take(chunks.indices)
        ids = paths.values.to_numpy()
        id_offsets = paths.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)]

        # Without byte fallback, consecutive unknown characters collapse into a single piece.
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero((ids[1:] == self.unknown) & (ids[:-1] == self.unknown)) + 1,
            id_offsets,
        )
        id_offsets = pa.array(
            id_offsets - np.searchsorted(repeated_unknowns, id_offsets), pa.int32()
        )
        return pa.ListArray.from_arrays(
            id_offsets, pa.array(np.delete(ids, repeated_unknowns))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode piece ids to text by running the inverse transducer, which is deterministic."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown
        )
        decoded_pieces = Strings.of(self.surfaces.take(valid_ids))
        id_offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
        )
        texts = (
            Strings(decoded_pieces.data, decoded_pieces.offsets[id_offsets])
            .to_arrow()
            .to_pylist()
        )
        prefix = b" " * self.strips_prefix
        return pa.array(
            [text.removeprefix(prefix).decode(errors="replace") for text in texts],
            pa.string(),
        )

    def _shortest_paths(self, chunks: pa.Array) -> pa.Array:
        """Return the piece ids for each distinct chunk, reusing cached paths from earlier batches."""
        cache_indices = pc.index_in(chunks, self.solved).fill_null(-1).to_numpy().copy()
        uncached = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.solved) + np.arange(len(uncached))
        self.paths = pa.concat_arrays(
            [self.paths, _Lattice(self, Strings.of(uncached)).shortest_paths()]
        )
        self.solved = pa.concat_arrays([self.solved, uncached])
        paths = self.paths.take(cache_indices)
        if self.solved.nbytes + self.paths.nbytes > MAX_SOLVED_BYTES:
            self._forget()
        return paths

    def _forget(self) -> None:
        self.solved, self.paths = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )


class _Lattice:
    """The composition of a transducer with text chunks, expanded lazily during the search.

    Only the best path to each position is stored. This also suffices with the merge filter, since every
    prefix has exactly one BPE encoding. Chunks are separated by a padding byte so that they share no state.
    """

    def __init__(self, model: PieceTransducer, chunks: Strings):
        self.model = model
        self.data = np.insert(chunks.data, chunks.offsets[1:], 0)
        self.starts = chunks.offsets[:-1] + np.arange(len(chunks.offsets) - 1)
        self.stops = self.starts + np.diff(chunks.offsets)
        self.distance = np.full(len(self.data), math.inf)
        self.distance[self.starts] = 0
        self.piece = np.full(len(self.data), NO_LABEL)
        self.source = np.zeros(len(self.data), np.int64)

        self.is_lead = self.data & 0xC0 != 0x80
        char_starts = np.flatnonzero(self.is_lead)
        is_piece = np.zeros(len(self.data), bool)
        for starts, _, _ in model.characters.matches(
            self.data, char_starts, np.append(char_starts[1:], len(self.data))
        ):
            is_piece[starts] = True
        self.falls_back = ~is_piece[char_starts][np.cumsum(self.is_lead) - 1]

    def shortest_paths(self) -> pa.Array:
        """Return the list of piece ids on each chunk's shortest path."""
        on_path = np.zeros(len(self.data), bool)
        is_short = self.stops - self.starts <= SHORT_CHUNK
        self._search_together(self.starts[is_short], self.stops[is_short], on_path)
        for start, stop in zip(
            self.starts[~is_short].tolist(), self.stops[~is_short].tolist()
        ):
            self._search_alone(start, stop, on_path)
        ends = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(ends, self.starts), len(ends))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(self.piece[ends], pa.int32())
        )

    def _arcs(self, starts: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
        yield from self.model.trie.matches(self.data, starts, limits)
        fallback_starts = starts[self.falls_back[starts]]
        yield np.array(
            [
                fallback_starts,
                fallback_starts + 1,
                self.model.fallback[self.data[fallback_starts]],
            ]
        )

    def _weights(self, starts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return arc weights. For a character that uses byte fallback, only the first byte is weighted."""
        return self.model.weights[pieces] * self.is_lead[starts]

    def _search_together(
        self, starts: np.ndarray, stops: np.ndarray, on_path: np.ndarray
    ) -> None:
        merges = self.model.merges
        frontier = starts
        limits = stops
        while len(frontier):
            for sources, targets, pieces in self._arcs(frontier, limits):
                distances = self.distance[sources] + self._weights(sources, pieces)
                improved = np.flatnonzero(distances < self.distance[targets])
                if merges is not None:
                    pair_indices, pairs = pd.factorize(
                        self.piece[sources[improved]] << 32 | pieces[improved]
                    )
                    improved = improved[
                        np.fromiter(map(merges.__getitem__, pairs.tolist()), float)[
                            pair_indices
                        ]
                        < math.inf
                    ]
                reached = targets[improved]
                self.distance[reached], self.piece[reached] = (
                    distances[improved],
                    pieces[improved],
                )
                self.source[reached] = sources[improved]
            is_active = frontier + 1 < limits
            frontier = frontier[is_active] + 1
            limits = limits[is_active]
        while len(stops):
            on_path[stops] = True
            stops = self.source[stops]
            stops = stops[self.piece[stops] != NO_LABEL]

    def _search_alone(self, start: int, stop: int, on_path: np.ndarray) -> None:
        merges = self.model.merges
        distance, last_piece, backpointer = map(
            memoryview, (self.distance, self.piece, self.source)
        )
        for window_start in range(start, stop, WINDOW):
            positions = np.arange(window_start, min(window_start + WINDOW, stop))
            arcs = sort_matches(self._arcs(positions, np.full_like(positions, stop)))
            for source, target, piece, weight in zip(
                *arcs.tolist(), self._weights(arcs[0], arcs[2]).tolist()
            ):
                total = distance[source] + weight
                if total < distance[target] and (
                    merges is None
                    or merges[last_piece[source] << 32 | piece] < math.inf
                ):
                    distance[target], last_piece[target], backpointer[target] = (
                        total,
                        piece,
                        source,
                    )
        while stop > start:
            on_path[stop] = True
            stop = backpointer[stop]
