"""Vectorised word tokenisation and n-gram hashing for batches of texts, for use on executors.

A word is a run of characters other than ASCII whitespace.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are many times larger than the input text, so each task processes this many bytes at a time.
SLICE_BYTES = 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

# The increment and the finaliser constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def word_spans(text: str) -> list[tuple[int, int]]:
    """Return the start and end offset of each word, in code points."""
    return [word.span() for word in re.finditer(WORD_PATTERN, text)]


def slice_by_size(
    values: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose sizes sum to roughly ``target_size``, without splitting any value."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // target_size)) + 1
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values[start:end]


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly ``slice_bytes`` each, without splitting any text."""
    texts = texts.cast(pa.string())
    return slice_by_size(texts, pc.binary_length(texts), slice_bytes)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text column.

    Each batch is copied several times off-heap when it is sent to Python, so this also lowers the Arrow batch size
    unless the active session has set its own limit.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts, slice_bytes):
                yield func(chunk)
                # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
                pa.default_memory_pool().release_unused()

    return process_batches


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their byte offsets. ``texts`` must not contain nulls."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    for shift, factor in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order. Each has a ``vocabulary`` index and a row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null texts are treated as empty."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten()
        is_word = pc.not_equal(words, "")
        encoded = words.filter(is_word).dictionary_encode()
        rows = split.value_parent_indices().filter(is_word).to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, len(texts))

    def subset(self, mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by a boolean mask."""
        keep = mask[self.rows]
        return Words(
            self.vocabulary,
            self.codes[keep],
            (np.cumsum(mask) - 1)[self.rows[keep]],
            int(mask.sum()),
        )

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally restricted to the words in ``selection``."""
        return np.bincount(self.rows[selection], minlength=self.n_texts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, which holds one integer per vocabulary entry, over the words of each text."""
        weights = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.rows, weights, minlength=self.n_texts).astype(np.int64)

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of every n-gram of ``width`` words within a text.

        With ``keep_short``, a text with fewer than ``width`` words produces a single window containing all of them.
        """
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]
        counts = self.count()
        words_left = np.cumsum(counts)[self.rows] - np.arange(len(self.rows))
        hashes = word_hashes.copy()
        for step in range(1, width):
            hashes *= _GOLDEN_GAMMA
            hashes[:-step] += word_hashes[step:] * (words_left[:-step] > step)
        starts = np.flatnonzero(
            words_left
            >= (np.minimum(counts, width)[self.rows] if keep_short else width)
        )
        return starts, mix64(hashes[starts])
