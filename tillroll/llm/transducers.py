"""Finite-state transducers on UTF-8 bytes, vectorised with NumPy over batches of texts."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE = ord(" ")
NO_LABEL = -1


class Strings(NamedTuple):
    """Strings stored in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Strings":
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def limits(self, positions: np.ndarray) -> np.ndarray:
        """Return the end offset of the string containing each position."""
        return self.offsets[np.searchsorted(self.offsets, positions, side="right")]


class Trie:
    """A deterministic transducer that matches one of a set of byte strings and emits its label."""

    def __init__(self, labels: Mapping[bytes, int]):
        arcs, final_labels = {}, {}
        for word, label in labels.items():
            state = 0
            for byte in word:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            final_labels[state] = label
        # Arcs are keyed by source state and input byte; arc n leads to state n + 1.
        self.arcs = pd.Index(np.fromiter(arcs, np.int64, len(arcs)))
        self.first_bytes = self.arcs.get_indexer(np.arange(256)) >= 0
        self.labels = np.full(len(arcs) + 1, NO_LABEL)
        self.labels[list(final_labels)] = list(final_labels.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the starts, ends and labels of all matches beginning at ``starts``, one array per match length."""
        states, ends = np.zeros_like(starts), starts
        while len(starts):
            states = self.arcs.get_indexer(states << 8 | data[ends]) + 1
            ends = ends + 1
            accepted = np.flatnonzero(self.labels[states] != NO_LABEL)
            yield np.array(
                [starts[accepted], ends[accepted], self.labels[states[accepted]]]
            )
            active = np.flatnonzero((states > 0) & (ends < limits))
            states = states[active]
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]

    def scan(self, texts: Strings) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and label of each non-overlapping leftmost-longest match."""
        starts = np.flatnonzero(self.first_bytes[texts.data])
        matches = sort_matches(self.matches(texts.data, starts, texts.limits(starts)))
        prev_end = 0
        for start, end, label in zip(
            *matches[:, np.diff(matches[0], append=-1) != 0].tolist()
        ):
            if start >= prev_end:
                prev_end = end
                yield start, end, label


def sort_matches(matches: Iterator[np.ndarray]) -> np.ndarray:
    """Concatenate matches into one array, ordered by start offset and then by length."""
    all_matches = np.concatenate([np.empty((3, 0), np.int64), *matches], axis=1)
    return all_matches[:, np.argsort(all_matches[0], kind="stable")]


class LongestMatchRewriter:
    """Applies replacement rules using leftmost-longest matching, leaving unmatched text unchanged."""

    def __init__(self, rules: Mapping[str, str]):
        self.trie = Trie(
            {source.encode(): rule_index for rule_index, source in enumerate(rules)}
        )
        self.outputs = [target.encode() for target in rules.values()]

    def __call__(self, texts: Strings) -> Strings:
        data = texts.data.tobytes()
        parts = []
        ends = [0]
        offset_shifts = [0]
        for start, end, rule_index in self.trie.scan(texts):
            parts += data[ends[-1] : start], self.outputs[rule_index]
            ends.append(end)
            offset_shifts.append(offset_shifts[-1] + len(parts[-1]) - (end - start))
        offsets = (
            texts.offsets
            + np.array(offset_shifts)[
                np.searchsorted(ends, texts.offsets, side="right") - 1
            ]
        )
        return Strings(
            np.frombuffer(b"".join([*parts, data[ends[-1] :]]), np.uint8), offsets
        )


class WhitespaceNormaliser:
    """Optionally prepends a space to each text, and optionally collapses repeated spaces and trims both ends.

    The states are start of text, inside a word and between words. For each input byte, space or
    not, an arc emits nothing (0), the byte (1), or a space followed by the byte (2).
    """

    WORD, GAP, START = range(3)

    def __init__(self, add_prefix: bool, squeeze: bool):
        self.squeeze = squeeze
        self.output_sizes = np.zeros((3, 2), np.uint8)
        self.output_sizes[self.WORD] = 1, not squeeze
        self.output_sizes[self.GAP] = 1 + squeeze, not squeeze
        self.output_sizes[self.START] = 1 + add_prefix, 0 if squeeze else 1 + add_prefix

    def __call__(self, texts: Strings) -> Strings:
        is_space = (texts.data == SPACE).view(np.uint8)
        # The previous byte determines the state, except that trimmed leading spaces stay in START.
        states = np.concatenate(
            [[self.START], is_space], dtype=np.uint8, casting="unsafe"
        )
        start_offsets = texts.offsets
        if self.squeeze:
            non_space_offsets = np.append(np.flatnonzero(is_space == 0), len(is_space))
            start_offsets = non_space_offsets[
                np.searchsorted(non_space_offsets, start_offsets)
            ]
        states[start_offsets] = self.START
        sizes = self.output_sizes.ravel().take(2 * states[:-1] + is_space)

        deletions = np.flatnonzero(sizes == 0)
        insertions = np.flatnonzero(sizes == 2)
        data = np.insert(
            np.delete(texts.data, deletions),
            insertions - np.searchsorted(deletions, insertions),
            SPACE,
        )
        offset_shifts = np.searchsorted(insertions, texts.offsets) - np.searchsorted(
            deletions, texts.offsets
        )
        return Strings(data, texts.offsets + offset_shifts)
