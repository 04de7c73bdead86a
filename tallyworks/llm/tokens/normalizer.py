"""SentencePiece normalization that tracks the original offset of each normalized byte."""

from typing import NamedTuple

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

from tallyworks.llm.ragged import concat_ranges

# The marker that represents a space within pieces.
SPACE_MARK = "▁".encode()

_SPACE = ord(" ")


class AlignedBytes(NamedTuple):
    """Normalized bytes with the original offset of each byte, plus a final end offset."""

    text: bytes
    origins: np.ndarray


class CharacterMap:
    """A model's compiled rules: a double-array trie of byte strings, and their replacements."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack each unit's bit fields as defined by the trie's file format.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, source: AlignedBytes) -> tuple[AlignedBytes, int]:
        """Apply the longest matching rule at each position of the original text, left to right.

        Also returns the offset of the first deleted span, or the text's length if there is none.
        """
        text = np.frombuffer(source.text, np.uint8)
        starts, ends, replacement_offsets = self._leftmost_matches(text)
        sizes = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        # Expand the first byte of each match to the replacement's length and drop its other bytes.
        widths = np.ones(len(text) + 1, np.int64)
        widths[concat_ranges(starts, ends - starts)] = 0
        widths[starts] = sizes
        rewritten = np.repeat(text, widths[:-1])
        output_starts = np.cumsum(widths)[starts] - sizes
        rewritten[concat_ranges(output_starts, sizes)] = self._replacements[
            concat_ranges(replacement_offsets, sizes)
        ]
        aligned = AlignedBytes(rewritten.tobytes(), np.repeat(source.origins, widths))
        return aligned, int(starts[sizes == 0].min(initial=len(text)))

    def _leftmost_matches(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the trie from all characters at once; drop matches that overlap earlier ones."""
        match_ends, replacement_offsets = np.zeros((2, len(text)), np.int64)
        starts = np.flatnonzero(_is_character_start(text))
        nodes, depth = np.zeros_like(starts), 0
        while len(starts):
            in_bounds = starts + depth < len(text)
            starts, byte = starts[in_bounds], text[starts[in_bounds] + depth]
            nodes = self._children[nodes[in_bounds]] ^ byte
            has_edge = self._label[nodes] == byte
            starts = starts[has_edge]
            nodes = nodes[has_edge]
            depth = depth + 1
            matched = self._ends_rule[nodes]
            match_ends[starts[matched]] = starts[matched] + depth
            replacement_offsets[starts[matched]] = self._value[
                self._children[nodes[matched]]
            ]

        match_starts, last_end = [], 0
        for start in np.flatnonzero(match_ends).tolist():
            if start >= last_end:
                match_starts.append(start)
                last_end = match_ends[start]
        return (
            np.array(match_starts, np.int64),
            match_ends[match_starts],
            replacement_offsets[match_starts],
        )


class Normalizer:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, spec: NormalizerSpec):
        self._spec = spec
        self._map = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        self._space = SPACE_MARK if spec.escape_whitespaces else b" "

    def __call__(self, original: bytes) -> AlignedBytes:
        """Normalize a text, aligning each byte to the start of its source character or match."""
        is_boundary = np.append(
            _is_character_start(np.frombuffer(original, np.uint8)), True
        )
        origins = np.maximum.accumulate(
            np.arange(len(is_boundary), dtype=np.int32) * is_boundary
        )
        aligned = AlignedBytes(original, origins)
        first_deleted = len(original)
        if self._map:
            aligned, first_deleted = self._map.rewrite(aligned)
        is_blank = not original
        if self._spec.remove_extra_whitespaces:
            aligned = _collapse_spaces(aligned)
            is_blank = not aligned.text
        if self._spec.add_dummy_prefix and not is_blank:
            origin = min(aligned.origins[0], first_deleted)
            aligned = AlignedBytes(
                b" " + aligned.text, np.insert(aligned.origins, 0, origin)
            )
        aligned = self._mark_spaces(aligned)
        return (
            self._trim_end(aligned) if self._spec.remove_extra_whitespaces else aligned
        )

    def _mark_spaces(self, aligned: AlignedBytes) -> AlignedBytes:
        is_space = np.append(np.frombuffer(aligned.text, np.uint8) == _SPACE, False)
        origins = np.repeat(aligned.origins, 1 + (len(self._space) - 1) * is_space)
        return AlignedBytes(aligned.text.replace(b" ", self._space), origins)

    def _trim_end(self, aligned: AlignedBytes) -> AlignedBytes:
        end = len(aligned.text)
        while aligned.text.endswith(self._space, 0, end):
            end -= len(self._space)
        return AlignedBytes(aligned.text[:end], aligned.origins[: end + 1])


def _is_character_start(text: np.ndarray) -> np.ndarray:
    return (text & 0xC0) != 0x80


def _collapse_spaces(aligned: AlignedBytes) -> AlignedBytes:
    """Strip leading spaces and collapse consecutive spaces into one."""
    text = np.frombuffer(aligned.text, np.uint8)
    is_space = text == _SPACE
    keep_mask = ~(np.append(is_space, False) & np.append(True, is_space))
    return AlignedBytes(text[keep_mask[:-1]].tobytes(), aligned.origins[keep_mask])
