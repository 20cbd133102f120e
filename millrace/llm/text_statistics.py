"""Per-text statistics used by the quality rules."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.words import Words, mix64

REPEAT_WINDOW_WORDS = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"


class TextStatistics:
    """Lazily computed, cached statistics for a batch of texts. Index by statistic name to get one count per text."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.fill_null("")
        self._known: dict[str, np.ndarray] = {}
        self._words: Words | None = None

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = np.asarray(STATISTICS[name](self), np.int64)
        return self._known[name]

    @property
    def words(self) -> Words:
        """The texts split into words, computed on first access."""
        if self._words is None:
            self._words = Words.of(self.texts)
        return self._words

    def subset(self, mask: np.ndarray) -> "TextStatistics":
        """Filter the batch by a boolean mask, preserving cached words and statistics."""
        subset = TextStatistics(self.texts.filter(mask))
        subset._known = {name: counts[mask] for name, counts in self._known.items()}
        subset._words = self._words and self._words.subset(mask)
        return subset


def _make_char_counter(pattern: str) -> Callable[[TextStatistics], np.ndarray]:
    return lambda batch: batch.words.total(
        pc.count_substring_regex(batch.words.vocabulary, pattern)
    )


def _make_word_counter(pattern: str) -> Callable[[TextStatistics], np.ndarray]:
    return lambda batch: batch.words.total(
        pc.match_substring_regex(batch.words.vocabulary, pattern)
    )


def _count_duplicate_lines(batch: TextStatistics) -> list[int]:
    texts = batch.texts.cast(pa.binary()).to_pylist()
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return [len(lines) - len(set(lines)) for lines in non_blank_lines]


def _count_repeated_ngram_words(batch: TextStatistics) -> np.ndarray:
    words = batch.words
    starts, hashes = words.windows(REPEAT_WINDOW_WORDS)
    ngram_ids = (
        pa.array(hashes ^ mix64(words.rows[starts].astype(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.rows), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return words.count(is_covered)


def _count_adjacent_duplicate_words(batch: TextStatistics) -> np.ndarray:
    words = batch.words
    return words.count(
        np.flatnonzero((np.diff(words.codes) == 0) & (np.diff(words.rows) == 0))
    )


STATISTICS: dict[str, Callable[[TextStatistics], np.ndarray | list[int]]] = {
    "n_words": lambda batch: batch.words.count(),
    # Total word length in code points.
    "word_chars": lambda batch: batch.words.total(
        pc.utf8_length(batch.words.vocabulary)
    ),
    "n_symbols": _make_char_counter(_SYMBOL_PATTERN),
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by an n-gram that occurs more than once in the text, including its first occurrence.
    "n_repeat_words": _count_repeated_ngram_words,
    # Words identical to the previous word.
    "n_echoed_words": _count_adjacent_duplicate_words,
    # Words with at least one uppercase letter and no lowercase letters.
    "n_capital_words": lambda batch: batch.words.total(
        pc.utf8_is_upper(batch.words.vocabulary)
    ),
    "n_lettered_words": _make_word_counter(r"\pL"),
    "n_alphanumeric_words": _make_word_counter(r"[\pL\pN]"),
}
