"""Secret scanning that separates leaked credentials from examples by counting distinct owners.

Patterns alone can't distinguish a leaked key from one in documentation. Corpus frequency can: an example is copied by
many owners, while a live credential has a single owner, even if it appears in many of their repositories. Each
candidate is hashed in the task that finds it, and distinct repositories and owners are counted per hash. Plaintext
secrets are never shuffled or stored.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from millrace.llm.words import make_text_udf
from millrace.operators.skew import join_on_group
from millrace.session import materialize

EXAMPLE_OWNER_THRESHOLD = 3

_MIN_BITS_PER_CHARACTER = 2.5
_MIN_OPAQUE_BITS_PER_CHARACTER = 4.0
# Substrings that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx", re.IGNORECASE
)

_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "secret_hash": pa.string(),
        "looks_live": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SecretDetector:
    """A regex detector for one kind of secret. Spans cover the full match; the value is the ``value`` group, if any.

    ``pattern`` must be valid in both Python and RE2. Matches whose value fails ``accepted`` are dropped. A
    ``tentative`` detector is prone to false positives, so its matches are reported only when classified as live.
    """

    kind: str
    pattern: str
    accepted: Callable[[str], bool] = bool
    tentative: bool = False


def shannon_entropy(value: str) -> float:
    """Return the Shannon entropy of ``value`` in bits per character."""
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _is_high_entropy(value: str) -> bool:
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and shannon_entropy(value) >= _MIN_OPAQUE_BITS_PER_CHARACTER


DEFAULT_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]{16,}"),
    SecretDetector("hex", "[0-9a-f]{24,}"),
    SecretDetector("login", r"://[^\s:/@]+:(?P<value>[^\s/@]+)@", tentative=True),
    SecretDetector("opaque", "[A-Za-z0-9+/_-]{24,}", _is_high_entropy, tentative=True),
)


def find_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    id_column: str = "doc_id",
    text_column: str = "text",
    detectors: Sequence[SecretDetector] = DEFAULT_DETECTORS,
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Return one row per finding: document id, ``kind``, ``start``, ``end``, ``secret_hash``, counts and a verdict.

    Spans are in code points, with an exclusive end. ``n_repositories`` and ``n_owners`` are distinct counts for the
    value across all of ``docs`` and all kinds. ``verdict`` is ``example`` if the value has at least
    ``example_owner_threshold`` owners, else ``placeholder`` if it has low entropy or matches a placeholder pattern,
    else ``live`` for a single owner and ``shared`` for several.

    Null or empty text has no findings. A null owner, repository or id is treated as a regular value. Findings from
    duplicate rows are deduplicated. Other columns are ignored, and empty input returns an empty result.
    """
    fields = (
        "kind: string, start: int, end: int, secret_hash: string, looks_live: boolean"
    )
    scan_udf = make_text_udf(
        partial(_scan_texts, detectors), f"array<struct<{fields}>>"
    )
    ownership_columns = col(owner_column).alias("owner"), col(repository_column).alias(
        "repository"
    )
    scanned = docs.select(
        col(id_column).alias("id"), *ownership_columns, inline(scan_udf(text_column))
    )
    candidates = materialize(scanned)

    occurrences = candidates.select("secret_hash", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("secret_hash", "owner").count()
    hash_counts = by_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    verdict = (
        when(col("n_owners") >= example_owner_threshold, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    is_tentative = col("kind").isin(
        [detector.kind for detector in detectors if detector.tentative]
    )
    findings = candidates.drop("owner", "repository").distinct()
    classified = join_on_group(findings, hash_counts, ["secret_hash"]).withColumn(
        "verdict", verdict
    )
    return classified.filter(~is_tentative | (col("verdict") == "live")).select(
        col("id").alias(id_column),
        "kind",
        "start",
        "end",
        "secret_hash",
        "n_repositories",
        "n_owners",
        "verdict",
    )


def format_spans(kinds: Sequence[str]) -> Column:
    """Aggregate a document's findings of ``kinds`` as comma-separated ``kind:start:end``, sorted by start and kind."""
    rank = array_position(lit(list(kinds)), col("kind"))
    span = struct(
        "start",
        rank.alias("rank"),
        concat_ws(":", "kind", "start", "end").alias("label"),
    )
    return array_join(sort_array(collect_list(when(rank > 0, span)))["label"], ",")


def _scan_texts(detectors: Sequence[SecretDetector], texts: pa.Array) -> pa.Array:
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for detector in detectors:
        pattern = re.compile(detector.pattern, re.ASCII)
        # Prefilter with RE2, which rules out most texts much faster than Python's regex engine.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                value = match.groupdict().get("value", match[0])
                if detector.accepted(value):
                    looks_live = shannon_entropy(
                        value
                    ) >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(
                        value
                    )
                    secret_hash = hashlib.sha256(value.encode()).hexdigest()
                    candidates[row].append(
                        (detector.kind, *match.span(), secret_hash, looks_live)
                    )
    return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))
