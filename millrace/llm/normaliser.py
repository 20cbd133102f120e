"""The normalisation stage of a SentencePiece transducer: applies the model's rewrite rules and marks word boundaries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

from millrace.llm.words import to_bytes_and_offsets, slice_texts

WORD_MARK = "▁"

# Bit fields of a 32-bit unit in the double-array trie that stores a model's rules.
_LABEL_MASK = 0x800000FF
_ACCEPTS_BIT = 0x100
_FAR_OFFSET_BIT = 0x200
_OFFSET_SHIFT = 10
_VALUE_MASK = 0x7FFFFFFF


class RuleTable:
    """A model's normalisation rules, such as NFKC, as a deterministic longest-match transducer over bytes."""

    def __init__(self, charsmap: bytes) -> None:
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self.units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self.offsets = (self.units >> _OFFSET_SHIFT) * np.where(
            self.units & _FAR_OFFSET_BIT, 256, 1
        )
        self.outputs = pa.array(charsmap[trie_end:].decode().split("\0"))
        self.output_ends = np.flatnonzero(
            np.frombuffer(charsmap[trie_end:], np.uint8) == 0
        )

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the rules in a single left-to-right pass. ``texts`` must not contain nulls."""
        encoded, text_offsets = to_bytes_and_offsets(texts)
        starts, ends, output_indices = _select_leftmost_matches(
            *self._longest_matches(encoded, text_offsets)
        )
        boundaries = np.unique(np.concatenate([text_offsets, starts, ends])).astype(
            np.int32
        )
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(encoded)
        )
        take_indices = np.arange(len(segments))
        take_indices[np.searchsorted(boundaries, starts)] = (
            len(segments) + output_indices
        )
        rewritten = pa.concat_arrays([segments, self.outputs]).take(take_indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(boundaries, text_offsets), rewritten
            ),
            "",
        )

    def _longest_matches(
        self, encoded: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and output index of the longest match at each position where a rule matches."""
        text_end = np.repeat(text_offsets[1:], np.diff(text_offsets))
        ends, values = np.zeros((2, len(encoded)), np.int64)
        starts = np.flatnonzero(encoded & 0xC0 != 0x80)
        states = np.full(len(starts), self.offsets[0])
        length = 0
        while len(starts):
            labels = encoded[starts + length]
            has_arc = self.units[states ^ labels] & _LABEL_MASK == labels
            starts = starts[has_arc]
            arcs = (states ^ labels)[has_arc]
            length = length + 1
            states = arcs ^ self.offsets[arcs]
            is_accepting = self.units[arcs] & _ACCEPTS_BIT != 0
            ends[starts[is_accepting]] = starts[is_accepting] + length
            values[starts[is_accepting]] = (
                self.units[states[is_accepting]] & _VALUE_MASK
            )
            has_next_byte = starts + length < text_end[starts]
            starts = starts[has_next_byte]
            states = states[has_next_byte]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], np.searchsorted(self.output_ends, values[starts])


class Normaliser:
    """Applies a SentencePiece model's text normalisation before tokenization."""

    def __init__(self, spec: "sentencepiece_model_pb2.NormalizerSpec") -> None:
        self.rules = (
            RuleTable(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        )
        self.adds_mark = spec.add_dummy_prefix
        self.squeezes_spaces = spec.remove_extra_whitespaces

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise non-null texts for vocabulary lookup, using a space in place of each word boundary marker."""
        is_empty = pc.equal(texts, "")
        if self.rules:
            texts = pa.concat_arrays(
                [self.rules.rewrite(chunk) for chunk in slice_texts(texts)]
            )
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), " +", " ")
        if self.adds_mark:
            texts = pc.if_else(
                is_empty, texts, pc.binary_join_element_wise("", texts, " ")
            )
        texts = pc.replace_substring(texts, WORD_MARK, " ")
        return pc.ascii_rtrim(texts, " ") if self.squeezes_spaces else texts


def _select_leftmost_matches(
    starts: np.ndarray, ends: np.ndarray, outputs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select non-overlapping matches from left to right. Only a match that overlaps the next can suppress others."""
    is_selected = np.ones(len(starts), bool)
    successors = np.searchsorted(starts, ends)
    for match in np.flatnonzero(ends[:-1] > starts[1:]).tolist():
        if is_selected[match]:
            is_selected[match + 1 : successors[match]] = False
    return starts[is_selected], ends[is_selected], outputs[is_selected]
