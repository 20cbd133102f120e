"""Small test corpora and brute-force reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.events import table

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ONE",
    "É é\u00a0x\u2028y \x1c\x85 😀\x00",
    " a\x0bb\x0cc\r\nd ",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int = 60) -> str:
    """Generate a text of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinsrhlé", k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential ids from 0 unless ``ids`` is given."""
    return table(
        spark,
        "doc_id BIGINT, text STRING",
        enumerate(texts) if ids is None else zip(ids, texts, strict=True),
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``extra_cols`` and columns named like the operators' internal columns, all set to the sentinel "stranger"."""
    conflicting_cols = [
        "id",
        "key",
        "row",
        "_key",
        "_FACTS",
        "_fields",
        "_row",
        "_lines",
        "odd.name",
        *extra_cols,
    ]
    return df.withColumns(dict.fromkeys(conflicting_cols, lit("stranger")))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def word_shingles(text: str | None) -> set[tuple]:
    """Return the distinct five-word shingles. A non-empty text with fewer words yields a single shingle."""
    words = split_words(text and text.translate(_ASCII_LOWERCASE_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def smallest_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each document to its near-duplicate group by computing the Jaccard similarity of all pairs."""
    shingle_sets = {doc_id: word_shingles(text) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        return (
            0
            < 4 * (n_common := len(left & right))
            >= 3 * (len(left) + len(right) - n_common)
        )

    return smallest_reachable(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )


def remove_duplicate_lines(texts: dict[int, str | None]) -> dict[int, str | None]:
    """Remove lines of 10 or more characters that also occur in a document with a smaller id."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[_normalize_line(line)].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        return len(_normalize_line(line)) < 10 or doc_id == min(
            doc_ids_by_line[_normalize_line(line)]
        )

    return {
        doc_id: text
        and "\n".join(line for line in text.split("\n") if should_keep(line, doc_id))
        for doc_id, text in texts.items()
    }


def _normalize_line(line: str) -> str:
    return line.strip(ASCII_WHITESPACE).translate(_ASCII_LOWERCASE_TABLE)
