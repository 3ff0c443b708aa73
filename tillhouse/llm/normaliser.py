"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets

SPACE_MARK = "\u2581".encode()

_SPACE = ord(" ")


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self.replacements = np.frombuffer(compiled[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the longest matching rule at each start offset in one vectorised trie traversal.

        Returns the match lengths in bytes (0 if no rule matches), and the offset and length of each
        replacement in `replacements`.
        """
        match_lengths, offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes, depth = np.zeros_like(active), 0
        null_terminated = np.append(source, np.uint8(0))
        while len(active):
            next_bytes = null_terminated[starts[active] + depth]
            nodes = self._children[nodes] ^ next_bytes
            depth = depth + 1
            has_transition = (self._labels[nodes] == next_bytes) & (next_bytes != 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            is_match = self._ends_rule[nodes]
            match_lengths[active[is_match]] = depth
            offsets[active[is_match]] = self._values[self._children[nodes[is_match]]]
        ends = self._terminators[np.searchsorted(self._terminators, offsets)]
        return match_lengths, offsets, ends - offsets


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's normalisation and whitespace rules. `verbatim` symbols bypass `rules`."""

    rules: CharacterMap | None
    adds_space: bool
    squeezes_spaces: bool
    space_is_suffix: bool
    verbatim: Sequence[bytes] = ()

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each byte's offset in `text`, plus a final end offset."""
        output, alignment = self._replaced(text)
        if self.squeezes_spaces:
            is_space = output == _SPACE
            keep = ~(is_space & np.concatenate(([True], is_space))[:-1])
            output, alignment = output[keep], alignment[keep]
        if not text or (self.squeezes_spaces and not len(output)):
            return b"", np.zeros(1, np.int32)
        alignment = np.append(alignment, np.int32(len(text)))
        if self.adds_space and not self.space_is_suffix:
            output = np.append(np.uint8(_SPACE), output)
            alignment = np.append(alignment[0], alignment)
        widths = np.append(np.where(output == _SPACE, len(SPACE_MARK), 1), 1)
        escaped = output.tobytes().replace(b" ", SPACE_MARK)
        alignment = np.repeat(alignment, widths)
        end = len(escaped)
        while self.squeezes_spaces and escaped.endswith(SPACE_MARK, 0, end):
            end -= len(SPACE_MARK)
        if self.adds_space and self.space_is_suffix:
            suffix_alignment = np.full(len(SPACE_MARK) + 1, alignment[end])
            return escaped[:end] + SPACE_MARK, np.append(
                alignment[:end], suffix_alignment
            )
        return escaped[:end], alignment[: end + 1]

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Apply the longest matching rule at each position not consumed by an earlier match."""
        source = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(source & 0xC0 != 0x80).astype(np.int32)
        char_lengths = np.diff(starts, append=np.int32(len(source)))
        if self.rules is None:
            return source, np.repeat(starts, char_lengths)

        match_lengths, offsets, sizes = self.rules.longest_matches(source, starts)
        is_copied = match_lengths == 0
        consumed = np.where(is_copied, char_lengths, match_lengths)
        for symbol in sorted(self.verbatim, key=len):
            pos = -1
            while (pos := text.find(symbol, pos + 1)) >= 0:
                char_index = np.searchsorted(starts, pos)
                is_copied[char_index], consumed[char_index] = True, len(symbol)
        offsets = np.where(is_copied, starts, offsets + len(source))
        sizes = np.where(is_copied, consumed, sizes)

        next_index = 0
        for char_index in np.flatnonzero(consumed > char_lengths).tolist():
            if char_index >= next_index:
                next_index = np.searchsorted(
                    starts, starts[char_index] + consumed[char_index]
                )
                sizes[char_index + 1 : next_index] = 0
        buffer = np.concatenate((source, self.rules.replacements))
        return buffer[concat_ranges(offsets, sizes)], np.repeat(starts, sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` into one array."""
    offsets = lengths_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
