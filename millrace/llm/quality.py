"""Quality rules applied as a short-circuiting filter cascade.

A document must pass every rule, so rule order affects only the cost: each rule is evaluated on just the documents that
passed all earlier rules. :func:`plan_cascade` profiles the rules on a sample and orders them by rejection rate per
unit cost (Hellerstein and Stonebraker, 1993; Babu et al., 2004).
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, struct

from millrace.llm.columns import unique_column_name, with_struct_fields
from millrace.llm.text_statistics import TextStatistics
from millrace.llm.words import make_text_udf, slice_texts

SAMPLE_ROWS = 2000

_MAX_RULES = 63
_CLOCK_TICK_SECONDS = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a rejection mask for a batch. It must evaluate each text independently."""

    name: str
    rejects: Callable[[TextStatistics], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its CPU seconds per document and its rejection rate on the documents that reach it."""

    rule: QualityRule
    cost: float
    rejection_rate: float


DEFAULT_RULES = (
    QualityRule("too_few_words", lambda stats: stats["n_words"] < 20),
    QualityRule(
        "repeated_passages",
        lambda stats: 100 * stats["n_repeat_words"] > 30 * stats["n_words"],
    ),
    QualityRule(
        "repeated_lines",
        lambda stats: 100 * stats["n_dup_lines"] > 10 * stats["n_words"],
    ),
    QualityRule(
        "echoed_words",
        lambda stats: 100 * stats["n_echoed_words"] > 30 * stats["n_words"],
    ),
    QualityRule(
        "symbol_noise",
        lambda stats: 100 * stats["n_symbols"] > 10 * stats["word_chars"],
    ),
    QualityRule(
        "shouting", lambda stats: 100 * stats["n_capital_words"] > 60 * stats["n_words"]
    ),
    QualityRule(
        "few_letters",
        lambda stats: 100 * stats["n_lettered_words"] < 40 * stats["n_words"],
    ),
    QualityRule(
        "loose_punctuation",
        lambda stats: 100 * stats["n_alphanumeric_words"] < 75 * stats["n_words"],
    ),
    QualityRule("tiny_words", lambda stats: stats["word_chars"] < 2 * stats["n_words"]),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order ``rules`` by rejection rate per unit cost, measured on a sample of about ``sample_rows`` documents.

    Rules are selected greedily on the remaining documents, so a rule's rejection rate excludes documents that an
    earlier rule already rejected. Rules that reject no additional documents come last, cheapest first.
    """
    if len(rules) > _MAX_RULES:
        raise ValueError(f"A cascade takes at most {_MAX_RULES} rules")
    sample = docs.select(text_column).sample(
        fraction=min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    profiles = sample.mapInArrow(
        partial(_profile_rules, rules), "rejections long, seconds array<double>"
    )
    seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    outcomes = (
        profiles.groupBy("rejections")
        .agg(count("*").alias("n"), seconds.alias("seconds"))
        .collect()
    )

    n_sampled = max(sum(outcome.n for outcome in outcomes), 1)
    costs = {
        i: sum(outcome.seconds[i] for outcome in outcomes) / n_sampled
        for i in range(len(rules))
    }
    steps = []
    while costs:
        n_remaining = max(sum(outcome.n for outcome in outcomes), 1)
        rates = {
            i: sum(o.n for o in outcomes if o.rejections >> i & 1) / n_remaining
            for i in costs
        }
        best = max(
            costs,
            key=lambda i: (rates[i] / max(costs[i], _CLOCK_TICK_SECONDS), -costs[i]),
        )
        steps.append(CascadeStep(rules[best], costs.pop(best), rates[best]))
        outcomes = [
            outcome for outcome in outcomes if not outcome.rejections >> best & 1
        ]
    return steps


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_column: str = "text",
    report: Sequence[str] = (),
    reorder: bool = True,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the statistics named in ``report``, replacing any columns with those names.

    ``kept`` doesn't depend on rule order. ``rejected_by`` is the first rule that rejected the document, so it may vary
    between runs if several rules fail, unless ``reorder`` is false and the rules run in the given order. Statistics in
    ``report`` are computed for all documents; others are computed only for documents that reach a rule that uses them.

    Null text is treated as empty. Each row is evaluated on its full text alone, so duplicate rows get the same result
    and nulls in other columns have no effect. Empty input returns an empty result.
    """
    cascade = (
        [step.rule for step in plan_cascade(docs, rules, text_column)]
        if reorder
        else rules
    )
    schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{name} long" for name in report)]
    )
    return with_struct_fields(
        docs, make_text_udf(partial(_run_cascade, cascade, report), schema)(text_column)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only their original columns."""
    row_column = unique_column_name(docs, "row")
    evaluated = evaluate_quality(
        docs.select(struct("*").alias(row_column), col(text_column).alias("text")),
        rules,
    )
    return evaluated.filter("kept").select(f"{row_column}.*")


def _profile_rules(
    rules: Sequence[QualityRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, for each text, a bitmask of the rules that reject it and each rule's amortised CPU time."""
    for texts in (
        chunk
        for batch in batches
        for chunk in slice_texts(batch.column(0).cast(pa.string()))
    ):
        base_stats = TextStatistics(texts)
        # Tokenisation runs once regardless of rule order, so exclude it from the rule timings.
        all_rows_mask = np.ones(base_stats.words.n_texts, bool)
        rejections = np.zeros(len(texts), np.int64)
        seconds = []
        for i, rule in enumerate(rules):
            uncached_stats = base_stats.subset(all_rows_mask)
            start_time = time.thread_time()
            rejections[rule.rejects(uncached_stats)] |= 1 << i
            seconds.append((time.thread_time() - start_time) / len(texts))
        timings = pa.array([seconds] * len(texts), pa.list_(pa.float64()))
        yield pa.record_batch({"rejections": rejections, "seconds": timings})


def _run_cascade(
    cascade: Sequence[QualityRule], report: Sequence[str], texts: pa.Array
) -> pa.Array:
    remaining, row_indices = TextStatistics(texts), np.arange(len(texts))
    reported_stats = {name: remaining[name] for name in report}
    rejected_by = np.full(len(texts), None)
    for rule in cascade:
        is_rejected = rule.rejects(remaining)
        rejected_by[row_indices[is_rejected]] = rule.name
        if is_rejected.all():
            break
        if is_rejected.any():
            remaining, row_indices = (
                remaining.subset(~is_rejected),
                row_indices[~is_rejected],
            )
    reasons = pa.array(rejected_by, pa.string())
    return pa.record_batch(
        {"kept": reasons.is_null(), "rejected_by": reasons, **reported_stats}
    ).to_struct_array()
