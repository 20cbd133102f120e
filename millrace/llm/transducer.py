"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The transducer is the composition of three parts, with weights in the tropical semiring:

- The *normaliser* applies the model's normalisation rules, prepends the word marker and treats spaces as that marker.
- The *lexicon* is a trie that emits a piece at each terminal state, with a fallback arc that encodes an unknown
  character as bytes. In a unigram model, a piece's weight is its negated score.
- The *grammar* assigns a weight to each pair of adjacent pieces. For a unigram model it is all zeros. A BPE model
  cannot be expressed with per-piece weights, so a pair has zero weight if merging its characters reproduces that pair,
  and infinite weight otherwise. Exactly one path has zero weight: the BPE tokenisation (Berglund and van der Merwe,
  2023).

In both cases, at most one state needs to be kept per input position, so the shortest-path search takes linear time.
All functions in this module are vectorised over batches of inputs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

from millrace.llm.normaliser import WORD_MARK, Normaliser
from millrace.llm.words import to_bytes_and_offsets, lengths_to_offsets, slice_by_size

_N_CODE_POINTS = 0x110000
_NONE = -1
# SentencePiece scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SLOTS = 1_048_573
# Input bytes per slice, chosen so that the lattice fits in the CPU cache.
_LATTICE_BYTES = 128 * 1024


class _IntMap:
    """An immutable hash map of non-negative integers, with linear probing and vectorised lookups."""

    def __init__(self, entries: dict[int, int]) -> None:
        self.size = 4 * len(entries) + 1
        keys = [_NONE] * self.size
        values = [_NONE] * self.size
        for key, slot in zip(
            entries, self._home(np.array(list(entries), np.int64)).tolist()
        ):
            while keys[slot] != _NONE:
                slot = (slot + 1) % self.size
            keys[slot], values[slot] = key, entries[key]
        self.keys = np.array(keys, np.int64)
        self.values = np.array(values, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._home(keys)
        slot_keys = self.keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _NONE))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % self.size
            slot_keys = self.keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _NONE)]
        return self.values[slots].astype(np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        return (hashes * np.uint64(self.size) >> np.uint64(32)).view(np.int64)


class _MergeGrammar:
    """BPE weights for adjacent pieces, computed lazily because there are too many pairs to precompute.

    As a piece is merged from its characters, each of its edges holds a sequence of symbols, one per phase. A pair is
    invalid if, in any phases the two pieces are in at the same time, the symbols at their boundary would merge first.
    """

    def __init__(self, ids: dict[str, int], costs: np.ndarray) -> None:
        self.costs = np.append(costs, np.inf)
        self.stride = len(costs)
        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        self.merges = _IntMap(
            {
                ids[a] * self.stride + ids[b]: ids[a + b]
                for a, b in splits
                if a in ids and b in ids
            }
        )
        piece_costs = {piece: float(costs[piece_id]) for piece, piece_id in ids.items()}
        edges = {piece: self._edge_phases(piece, piece_costs) for piece in ids}
        self.reachable = {
            piece
            for piece, (left_edge, _) in edges.items()
            if left_edge[-1][0] == piece
        }
        phases = [
            phase
            for edge_pair in edges.values()
            for edge in edge_pair
            for phase in edge
        ]
        self.symbol = np.array([ids[symbol] for symbol, _ in phases], np.int64)
        self.exit_cost = np.array([cost for _, cost in phases])
        self.first_phase = np.zeros((len(costs), 2), np.int64)
        starts = lengths_to_offsets(
            [len(edge) for edge_pair in edges.values() for edge in edge_pair]
        )[:-1]
        self.first_phase[list(ids.values())] = starts.reshape(-1, 2)
        self.cache: tuple[np.ndarray, np.ndarray] | None = None

    @staticmethod
    def _edge_phases(
        piece: str, costs: dict[str, float]
    ) -> list[list[tuple[str, float]]]:
        """Return the left and right edge phases, each as its symbol and the highest merge cost during that phase."""
        symbols, left, right = list(piece), {}, {}
        while True:
            merge_costs = [
                costs.get(a + b, math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            min_cost = min(merge_costs, default=math.inf)
            left[symbols[0]] = max(left.get(symbols[0], -math.inf), min_cost)
            right[symbols[-1]] = max(right.get(symbols[-1], -math.inf), min_cost)
            if min_cost == math.inf:
                return [list(left.items()), list(right.items())]
            idx = merge_costs.index(min_cost)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return 0 for each pair where the right piece may follow the left piece, and infinity otherwise."""
        if self.cache is None:
            self.cache = np.full(_PAIR_CACHE_SLOTS, _NONE), np.zeros(
                _PAIR_CACHE_SLOTS, np.float32
            )
        cached_pairs, cached_weights = self.cache
        pairs = left_ids * self.stride + right_ids
        slots = pairs % _PAIR_CACHE_SLOTS
        weights = cached_weights[slots]
        misses = np.flatnonzero(cached_pairs[slots] != pairs)
        if len(misses):
            weights[misses] = self._replay(left_ids[misses], right_ids[misses])
            cached_pairs[slots[misses]], cached_weights[slots[misses]] = (
                pairs[misses],
                weights[misses],
            )
        return weights

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(left_ids))
        rows = np.arange(len(left_ids))
        left = self.first_phase[left_ids, 1]
        right = self.first_phase[right_ids, 0]
        while len(rows):
            boundary_cost = self.costs[
                self.merges.get(self.symbol[left] * self.stride + self.symbol[right])
            ]
            left_exit = self.exit_cost[left]
            right_exit = self.exit_cost[right]
            # Break cost ties in favour of the leftmost merge.
            crosses_boundary = (boundary_cost < left_exit) & (
                boundary_cost <= right_exit
            )
            weights[rows[crosses_boundary]] = np.inf
            active = ~crosses_boundary & np.isfinite(np.minimum(left_exit, right_exit))
            advance_left = left_exit <= right_exit
            rows = rows[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return weights


class PieceTransducer:
    """A SentencePiece-compatible encoder and decoder for unigram and BPE models.

    Without byte fallback, consecutive unknown characters collapse into one unknown piece. Models that would be encoded
    incorrectly, such as those with user-defined or unused pieces, are rejected.
    """

    def __init__(self, model_bytes: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        _validate_model(model)
        self.normaliser = Normaliser(model.normalizer_spec)
        piece_types = model.SentencePiece
        entries = list(enumerate(model.pieces))
        ids = {
            entry.piece.replace(WORD_MARK, " "): idx
            for idx, entry in entries
            if entry.type == piece_types.NORMAL
        }
        byte_ids = {
            int(entry.piece[1:-1], 16): idx
            for idx, entry in entries
            if entry.type == piece_types.BYTE
        }
        self.byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if byte_ids
            else None
        )
        self.unknown_id = model.trainer_spec.unk_id

        surfaces = {idx: piece.encode() for piece, idx in ids.items()}
        surfaces |= {idx: bytes([byte]) for byte, idx in byte_ids.items()}
        surfaces[self.unknown_id] = model.trainer_spec.unk_surface.encode()
        self.surfaces = pa.array(
            [surfaces.get(idx, b"") for idx, _ in entries], pa.binary()
        )
        self.opens_word = np.array(
            [entry.piece.startswith(WORD_MARK) for _, entry in entries]
        )

        self.weights = -np.array([entry.score for _, entry in entries])
        self.weights[self.unknown_id] = (
            self.weights[list(ids.values())].max() + _UNKNOWN_PENALTY
        )
        self.grammar = None
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            self.grammar = _MergeGrammar(ids, self.weights)
            self.weights = np.zeros(len(entries))
            ids = {
                piece: idx
                for piece, idx in ids.items()
                if piece in self.grammar.reachable
            }
        self._compile_lexicon(ids)

    def _compile_lexicon(self, ids: dict[str, int]) -> None:
        arcs, emitted = {}, {}
        for piece, piece_id in ids.items():
            state = 0
            for character in piece:
                state = arcs.setdefault(
                    state * _N_CODE_POINTS + ord(character), len(arcs) + 1
                )
            emitted[state] = piece_id
        self.arcs = _IntMap(arcs)
        # The extra last entry is a sentinel for state -1 (no matching arc).
        self.emitted = np.array(
            [emitted.get(state, _NONE) for state in range(len(arcs) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as piece ids, preserving nulls. Each distinct word is encoded only once."""
        words, word_offsets = _split_before_spaces(
            self.normaliser.apply(texts.fill_null(""))
        )
        distinct = words.dictionary_encode()
        chunks = slice_by_size(
            distinct.dictionary, pc.binary_length(distinct.dictionary), _LATTICE_BYTES
        )
        paths = pa.concat_arrays([self._encode_words(chunk) for chunk in chunks]).take(
            distinct.indices
        )
        return pa.ListArray.from_arrays(
            paths.offsets.take(word_offsets), paths.values, mask=texts.is_null()
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each sequence of ids to text, preserving nulls.

        Control ids produce no output, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8
        bytes become U+FFFD.
        """
        ids = sequences.flatten().fill_null(_NONE).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        surfaces = self.surfaces.take(ids)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), pa.scalar(b"")
        )
        skip_counts = self._opening_marks(
            ids, pc.binary_length(surfaces).to_numpy(), offsets
        ).tolist()
        texts = [
            text[skip:].decode(errors="replace")
            for text, skip in zip(joined.to_pylist(), skip_counts)
        ]
        return pc.if_else(sequences.is_null(), None, pa.array(texts, pa.string()))

    def _opening_marks(
        self, ids: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Count the leading word markers to strip from each sequence.

        These are the first word's marker and, if extra spaces are collapsed, any standalone markers before it.
        """
        collapses_spaces = self.normaliser.squeezes_spaces
        has_mark = self.opens_word[ids] & (
            self.normaliser.adds_mark or collapses_spaces
        )
        non_empty = np.flatnonzero(lengths > (has_mark & collapses_spaces))
        first_non_empty = np.append(non_empty, len(ids))[
            np.searchsorted(non_empty, offsets[:-1])
        ]
        marks_before = lengths_to_offsets(has_mark)
        return (
            marks_before[np.minimum(first_non_empty + 1, offsets[1:])]
            - marks_before[offsets[:-1]]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded, word_offsets = to_bytes_and_offsets(words)
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        byte_offsets = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded))
        word_starts = np.searchsorted(byte_offsets, word_offsets)
        starts, pieces = self._shortest_path(
            len(code_points), *self._compose(code_points, word_starts)
        )
        if self.byte_ids is None:
            is_unknown = pieces == self.unknown_id
            keep = ~(is_unknown & np.roll(is_unknown, 1)) | np.isin(starts, word_starts)
            return pa.ListArray.from_arrays(
                np.searchsorted(starts[keep], word_starts),
                pieces[keep].astype(np.int32),
            )

        is_fallback = pieces == self.unknown_id
        lengths = np.where(
            is_fallback, byte_offsets[starts + 1] - byte_offsets[starts], 1
        )
        offsets = lengths_to_offsets(lengths)
        ids = np.repeat(pieces, lengths).astype(np.int32)
        fallback_indices = np.flatnonzero(ids == self.unknown_id)
        shifts = np.repeat(
            (byte_offsets[starts] - offsets[:-1])[is_fallback], lengths[is_fallback]
        )
        ids[fallback_indices] = self.byte_ids[encoded[fallback_indices + shifts]]
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(starts, word_starts)], ids
        )

    def _compose(
        self, code_points: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the lattice for the words: the start, end and piece id of every arc the lexicon allows."""
        word_end = np.repeat(word_starts[1:], np.diff(word_starts))
        starts = np.arange(len(code_points))
        states = self.arcs.get(code_points)
        arcs = [
            (
                starts,
                starts + 1,
                np.where(
                    self.emitted[states] == _NONE, self.unknown_id, self.emitted[states]
                ),
            )
        ]
        length = 1
        while len(starts):
            active = (states != _NONE) & (starts + length < word_end[starts])
            starts = starts[active]
            states = self.arcs.get(
                states[active] * _N_CODE_POINTS + code_points[starts + length]
            )
            length += 1
            pieces = self.emitted[states]
            match_starts = starts[pieces != _NONE]
            arcs.append((match_starts, match_starts + length, pieces[pieces != _NONE]))
        return tuple(np.concatenate(column) for column in zip(*arcs))

    def _shortest_path(
        self,
        n_characters: int,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of each arc on the shortest path.

        Every path visits the positions that no arc spans, so the segments between them are searched in parallel,
        advancing one character per step.
        """
        positions = np.arange(n_characters + 1)
        span_deltas = np.bincount(starts + 1, minlength=len(positions)) - np.bincount(
            ends, minlength=len(positions)
        )
        is_boundary = np.cumsum(span_deltas) == 0
        depths = (
            (positions - np.maximum.accumulate(positions * is_boundary))[starts]
            + ends
            - starts
        )
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )

        distance = np.full(len(positions), np.inf)
        backpointers = np.zeros_like(positions)
        last_piece = np.zeros_like(positions)
        for arcs in np.split(by_depth, np.cumsum(np.bincount(depths))[1:-1]):
            start = starts[arcs]
            end = ends[arcs]
            piece = pieces[arcs]
            interior = np.flatnonzero(~is_boundary[start])
            path_costs = np.zeros(len(arcs))
            path_costs[interior] = distance[start[interior]]
            path_costs += self.weights[piece]
            if self.grammar:
                path_costs[interior] += self.grammar.weights(
                    last_piece[start[interior]], piece[interior]
                )
            np.minimum.at(distance, end, path_costs)
            is_best = path_costs == distance[end]
            backpointers[end[is_best]], last_piece[end[is_best]] = (
                start[is_best],
                piece[is_best],
            )

        on_path = is_boundary.copy()
        frontier = np.flatnonzero(is_boundary)
        while len(
            frontier := backpointers[frontier][~is_boundary[backpointers[frontier]]]
        ):
            on_path[frontier] = True
        path_positions = np.flatnonzero(on_path)
        return path_positions[:-1], last_piece[path_positions[1:]]


def _validate_model(model: "sentencepiece_model_pb2.ModelProto") -> None:
    trainer = model.trainer_spec
    types = model.SentencePiece
    pieces = {entry.piece for entry in model.pieces if entry.type == types.NORMAL}
    n_byte_pieces = sum(entry.type == types.BYTE for entry in model.pieces)
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has byte pieces but no byte fallback": n_byte_pieces > 0
        and not trainer.byte_fallback,
        "lacks pieces for its byte fallback": n_byte_pieces < 256
        and trainer.byte_fallback,
        "rewrites the text that it decodes": model.denormalizer_spec.precompiled_charsmap,
        "doesn't mark words at their start": trainer.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces,
        "has user-defined or unused pieces": any(
            e.type in (types.USER_DEFINED, types.UNUSED) for e in model.pieces
        ),
        "has pieces that span words": any(
            WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces
        ),
        "has pieces made of unknown characters": not pieces >= set("".join(pieces)),
    }
    for reason, failed in checks.items():
        if failed:
            raise ValueError(
                f"This SentencePiece model {reason}, which is not supported"
            )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with its leading spaces, and the offsets of each text's words."""
    encoded, text_offsets = to_bytes_and_offsets(texts)
    is_space = encoded == ord(" ")
    is_boundary = np.zeros(len(encoded) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(encoded)
    )
    return words, np.searchsorted(boundaries, text_offsets)
