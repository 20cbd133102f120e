"""Tests for toxicity scoring. All texts and insults are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.toxicity import find_maximal_segments, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support.events import table
from tests.support.results import assert_rows

INSULTS = ["grobnik", "snarfle", "blurgh"]
VOCABULARY = random_text(0, 300).split()


def _make_text(seed, n_insults=0, n_words=80):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=n_words) + rng.choices(INSULTS, k=n_insults)
    rng.shuffle(words)
    return " ".join(words)


def _make_labels_df(spark, rows):
    return table(spark, "doc_id BIGINT, toxic INT", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where every fifth text is toxic, plus many near-duplicates of another toxic text."""
    duplicated_text = f"{random_text(1, 300)} grobnik snarfle"
    texts = [_make_text(i, 3 * (i % 5 == 0)) for i in range(300)] + [
        replace_random_words(duplicated_text, seed, 1) for seed in range(60)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(361)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (0, 1), (9999, 1)]
    docs_df = with_conflicting_columns(documents(spark, [*texts, None]), "toxic")
    return train_toxicity(
        docs_df,
        with_conflicting_columns(
            _make_labels_df(spark, labels + edge_case_labels), "text"
        ),
    )


def _best_segments(scores, offset=0):
    """Find maximal segments by brute force: take the highest-scoring one (shortest on ties), then recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (score := sum(scores[start:end])) <= 0:
        return []
    best = (offset + start, offset + end, score)
    return [
        *_best_segments(scores[:start], offset),
        best,
        *_best_segments(scores[end:], offset + end),
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, -1, -1, 1, 2, 3]), max_size=40))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(
        [hit for hit in enumerate(scores) if hit[1] > 0], -1
    ) == _best_segments(scores)


def test_model_learns_only_insults_and_classifies_unseen_texts(spark, model):
    assert sorted(
        model.lexicon.tokens.filter(model.lexicon.log_odds > 0).to_pylist()
    ) == sorted(INSULTS)
    scored_df = score_toxicity(
        documents(spark, (_make_text(1000 + i, 3 * (i % 2)) for i in range(200))), model
    )
    assert all((row.score >= 0.7) == (row.doc_id % 2) for row in scored_df.collect())


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = [
        "«GROBNIK», 😀 snarfle blurgh grobnik snarfle!",
        "blurgh blurgh you grobnik snarfle blurgh",
    ]
    text = f"{_make_text(1, n_words=60_000)}\n{passages[0]} {_make_text(2, n_words=60_000)} {passages[1]}"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score >= 0.7 and all(passage.p_value < 0.05 for passage in row.passages)


def test_handles_edge_case_texts_duplicates_conflicting_columns_and_empty_input(
    spark, model
):
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2), "score"), model
    ).collect()
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 < row.score < 0.1 and row.passages == [] for row in scored_rows)
    assert_rows(score_toxicity(documents(spark, []), model), [])


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_scores_are_constant_when_training_labels_lack_a_class(spark, labels):
    docs_df = documents(spark, [_make_text(0, 3), _make_text(1, 3), ""])
    scores = {
        row.score
        for row in score_toxicity(
            docs_df, train_toxicity(docs_df, _make_labels_df(spark, labels))
        ).collect()
    }
    assert len(scores) == 1 and 0 < min(scores) < 1
