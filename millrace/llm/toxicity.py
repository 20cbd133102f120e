"""Toxic passage detection using maximal-scoring segment search.

Each token is scored by its log-odds of coming from a toxic rather than a clean text, smoothed by a Dirichlet prior
(Monroe et al., 2008). A linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999), so a toxic
passage is not diluted by the surrounding clean text. In clean text, the expected number of segments scoring above ``s``
(the E-value) is ``rate * n_tokens * exp(-decay * s)`` (Karlin and Altschul, 1990). This extreme-value distribution
determines which passages are significant for the text's length. A document's evidence of toxicity is the sum of its
segments' surprisals (negative log E-values, clipped at zero).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
    try_divide,
    when,
)

from millrace.llm.columns import with_struct_fields
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.words import Words, make_text_udf, slice_texts, word_spans
from millrace.operators.skew import broadcast_if_small
from millrace.session import materialize

PRIOR_COUNT = 2.0
MAX_LEXICON_TOKENS = 200_000
SIGNIFICANCE_LEVEL = 0.05

# Critical value of the likelihood-ratio statistic (G-test) at p = 0.0001.
_MIN_ASSOCIATION = 15.14
# A minimum per-token penalty keeps passages from merging even when the lexicon is too small to affect the totals.
_MAX_NEUTRAL_SCORE = -0.01
_EVIDENCE_DIGITS = 2
_NEWTON_STEPS = 50
_RIDGE_PENALTY = 0.02

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "p_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the tokens associated with toxicity, and the negative default score for all other tokens."""

    tokens: pa.Array
    log_odds: np.ndarray
    neutral_score: float

    def segments(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Return the token count and the maximal-scoring segments of each text."""
        words = Words.of(texts)
        lexicon_indices = (
            pc.index_in(_normalise_tokens(words.vocabulary), self.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        scores = np.append(self.log_odds, 0)[lexicon_indices][words.codes]
        hits = np.flatnonzero(scores > 0)
        hits_by_text = np.split(
            hits, np.searchsorted(words.rows[hits], np.arange(1, len(texts)))
        )
        counts = words.count()
        return counts, [
            find_maximal_segments(
                zip((text_hits - offset).tolist(), scores[text_hits].tolist()),
                self.neutral_score,
            )
            for text_hits, offset in zip(hits_by_text, np.cumsum(counts) - counts)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme-value distribution of clean segment scores, and a logistic calibration of the evidence."""

    lexicon: Lexicon
    rate: float
    decay: float
    intercept: float
    slope: float


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], gap_score: float
) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every maximal-scoring segment, in linear time.

    ``hits`` are ``(position, score)`` pairs with positive scores, in ascending order of position. All other positions
    score ``gap_score``.
    """
    # Each entry holds a segment's start and end, the cumulative score at both, and the index of the nearest earlier
    # segment with a lower starting cumulative score.
    segments: list[tuple[int, int, float, float, int]] = []
    total, end = 0.0, 0
    for position, score in hits:
        start, start_total = position, total + (position - end) * gap_score
        total, end = start_total + score, position + 1
        prev_index = len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index][2] >= start_total:
                prev_index = segments[prev_index][4]
            if prev_index < 0 or segments[prev_index][3] >= total:
                break
            start, _, start_total, _, earlier_index = segments[prev_index]
            del segments[prev_index:]
            prev_index = earlier_index
        segments.append((start, end, start_total, total, prev_index))
    return [
        (start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in segments
    ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    prior_count: float = PRIOR_COUNT,
    max_lexicon_tokens: int = MAX_LEXICON_TOKENS,
) -> ToxicityModel:
    """Train a model on all documents labelled 1 (toxic) or 0 (clean) in ``labels``.

    Near duplicates are collapsed to one example and each token counts once per text; otherwise the ordinary words of a
    heavily duplicated toxic text would be learned as toxic. ``prior_count`` is each token's pseudo-count. The lexicon
    contains the tokens significantly associated with toxicity, limited to the strongest ``max_lexicon_tokens``.
    Calibration uses leave-one-out scores.

    Null ids and other label values are ignored, a document with conflicting labels is toxic, and null text is treated
    as empty. If either class has no examples, the lexicon is empty and all texts get the same score.
    """
    doc_labels = labels.select(
        col(id_column).alias("doc_id"), col(label_column).cast("int").alias("toxic")
    )
    doc_labels = materialize(
        doc_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    examples = drop_near_duplicates(
        texts.join(broadcast_if_small(doc_labels), "doc_id")
    ).select("text", "toxic")

    counts = examples.mapInArrow(
        _count_tokens, "token string, in_clean long, in_toxic long"
    ).groupBy("token")
    counts = materialize(
        counts.agg(
            F.sum("in_clean").alias("in_clean"), F.sum("in_toxic").alias("in_toxic")
        )
    )
    lexicon, *leave_one_out_lexicons = _build_lexicons(
        counts, prior_count, max_lexicon_tokens
    )

    schema = "toxic int, n_tokens long, segment_scores array<double>"
    held_out = materialize(
        examples.mapInArrow(
            partial(_score_leave_one_out_segments, leave_one_out_lexicons), schema
        )
    )
    rate, decay = _fit_extreme_value_distribution(held_out.filter("toxic = 0"))
    surprisals = transform(
        "segment_scores", lambda score: decay * score - log(rate * col("n_tokens"))
    )
    evidence = aggregate(
        surprisals, lit(0.0), lambda acc, surprisal: acc + greatest(surprisal, lit(0.0))
    )
    bins = held_out.groupBy(F.round(log1p(evidence), _EVIDENCE_DIGITS)).agg(
        count("*"), F.sum("toxic")
    )
    return ToxicityModel(
        lexicon,
        rate,
        decay,
        *_fit_logistic(np.array(sorted(bins.collect())).reshape(-1, 3)),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Add each text's toxicity probability ``score`` and toxic ``passages``, replacing any columns with those names.

    Each passage has a ``start`` and an exclusive ``end`` in code points, a log-odds ``score``, and the ``p_value`` of
    that score in a clean text of the same length. Only passages with ``p_value <= significance`` are returned.

    Each full text is scored independently, so duplicate rows get the same result and other columns have no effect.
    Null or empty text has no passages and the minimum score. Empty input returns an empty result.
    """
    schema = "score double, passages array<struct<start: int, end: int, score: double, p_value: double>>"
    return with_struct_fields(
        docs,
        make_text_udf(partial(_score_texts, model, significance), schema)(text_column),
    )


def _normalise_tokens(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[^\pL\pM\pN]+|[^\pL\pM\pN]+$", ""
    )


def _split_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            yield from ((label, chunk) for chunk in slice_texts(texts) if len(chunk))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's document frequency per class. The row with a null token holds the total token count."""
    for label, texts in _split_by_label(batches):
        words = Words.of(texts)
        tokens = _normalise_tokens(words.vocabulary).dictionary_encode()
        n_distinct = max(len(tokens.dictionary), 1)
        doc_token_pairs = pc.unique(
            words.rows * n_distinct + tokens.indices.to_numpy()[words.codes]
        ).to_numpy()
        counts = np.append(np.bincount(doc_token_pairs % n_distinct), len(words.rows))
        vocabulary = pa.concat_arrays([tokens.dictionary, pa.nulls(1, pa.string())])
        yield pa.record_batch(
            {
                "token": vocabulary,
                "in_clean": counts * (1 - label),
                "in_toxic": counts * label,
            }
        )


def _build_lexicons(
    counts: DataFrame, prior_count: float, max_tokens: int
) -> list[Lexicon]:
    """Return the full lexicon, followed by its leave-one-out variants for a clean and for a toxic example."""
    totals = counts.filter("token IS NULL").first()
    n_clean, n_toxic = (totals.in_clean + 1, totals.in_toxic + 1) if totals else (1, 1)
    toxic_share = n_toxic / (n_clean + n_toxic)

    def g_statistic(in_clean: Column, in_toxic: Column) -> Column:
        classes = ((in_clean, 1 - toxic_share), (in_toxic, toxic_share))
        terms = (
            observed * log(try_divide(observed, (in_clean + in_toxic) * share))
            for observed, share in classes
        )
        return 2 * sum(coalesce(term, lit(0.0)) for term in terms)

    def log_odds(in_clean: Column, in_toxic: Column) -> Column:
        log_ratio = log(
            (in_toxic / toxic_share + prior_count)
            / (in_clean / (1 - toxic_share) + prior_count)
        )
        return when(
            g_statistic(in_clean, in_toxic) >= _MIN_ASSOCIATION, log_ratio
        ).otherwise(0.0)

    clean_count = col("in_clean")
    toxic_count = col("in_toxic")
    variants = {
        "whole": log_odds(clean_count, toxic_count),
        "without_clean": log_odds(greatest(clean_count - 1, lit(0)), toxic_count),
        "without_toxic": log_odds(clean_count, greatest(toxic_count - 1, lit(0))),
    }
    candidates = counts.withColumns(variants).filter(
        "token != '' AND without_clean > 0"
    )
    table = (
        candidates.orderBy(g_statistic(clean_count, toxic_count).desc(), "token")
        .limit(max_tokens)
        .toArrow()
    )
    toxic_tokens = table.filter(pc.greater(table["whole"], 0))
    neutral_rate_toxic = 1 - toxic_tokens["in_toxic"].to_numpy().sum() / n_toxic
    neutral_rate_clean = 1 - toxic_tokens["in_clean"].to_numpy().sum() / n_clean
    neutral_score = min(
        math.log(neutral_rate_toxic / neutral_rate_clean), _MAX_NEUTRAL_SCORE
    )
    return [
        Lexicon(
            table["token"].combine_chunks(), table[variant].to_numpy(), neutral_score
        )
        for variant in variants
    ]


def _score_leave_one_out_segments(
    lexicons: list[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for label, texts in _split_by_label(batches):
        n_tokens, segments_by_text = lexicons[label].segments(texts)
        scores = pa.array(
            [[score for _, _, score in segments] for segments in segments_by_text],
            pa.list_(pa.float64()),
        )
        labels = np.full(len(texts), label, np.int32)
        yield pa.record_batch(
            {"toxic": labels, "n_tokens": n_tokens, "segment_scores": scores}
        )


def _fit_extreme_value_distribution(clean_examples: DataFrame) -> tuple[float, float]:
    """Fit rate and decay by maximum likelihood, adding one pseudo-segment of score 1 (the mean for true log-odds)."""
    text_score = aggregate("segment_scores", lit(0.0), lambda acc, score: acc + score)
    # Sum as decimals for a deterministic result: a sum of doubles depends on row order.
    total_score = F.sum(text_score.cast("decimal(28, 9)"))
    sums = clean_examples.agg(
        F.sum("n_tokens"), F.sum(size("segment_scores")), total_score
    ).first()
    n_tokens, n_segments, score_sum = (float(value or 0) + 1 for value in sums)
    return n_segments / n_tokens, n_segments / score_sum


def _fit_logistic(bins: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, from rows of (binned log evidence, example count, toxic count)."""
    design = np.column_stack([np.ones(len(bins)), bins[:, 0]])
    n_examples = bins[:, 1]
    n_toxic = bins[:, 2]
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        gradient = (
            design.T @ (n_toxic - n_examples * predicted) - _RIDGE_PENALTY * weights
        )
        hessian = design.T * (
            n_examples * predicted * (1 - predicted)
        ) @ design + _RIDGE_PENALTY * np.eye(2)
        weights += np.linalg.solve(hessian, gradient)
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _score_texts(
    model: ToxicityModel, significance: float, texts: pa.Array
) -> pa.Array:
    evidence, passages = np.zeros(len(texts)), []
    for row, (n_tokens, segments) in enumerate(zip(*model.lexicon.segments(texts))):
        significant = []
        for start, end, score in segments:
            surprisal = model.decay * score - math.log(model.rate * n_tokens)
            evidence[row] += max(surprisal, 0)
            if (p_value := -math.expm1(-math.exp(-surprisal))) <= significance:
                significant.append((start, end, score, p_value))
        spans = word_spans(texts[row].as_py()) if significant else []
        passages.append(
            [
                (spans[start][0], spans[end - 1][1], *stats)
                for start, end, *stats in significant
            ]
        )
    scores = _sigmoid(model.intercept + model.slope * np.log1p(evidence))
    return pa.record_batch(
        {"score": scores, "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE))}
    ).to_struct_array()
