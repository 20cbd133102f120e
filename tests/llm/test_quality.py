from collections import Counter

import numpy as np

from millrace.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_rows, to_sorted_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 19),
    "repeated_passages": f"{random_text(2, 10)} {random_text(3, 40)} {random_text(2, 10)}",
    "repeated_lines": "\nmenu\n".join(random_text(seed, 4) for seed in range(10)),
    "echoed_words": " ".join(f"{word} {word}" for word in random_text(4).split()),
    "symbol_noise": random_text(5).replace(" ", "### "),
    "shouting": random_text(6).upper(),
    "few_letters": " ".join(map(str, range(100, 160))),
    "loose_punctuation": random_text(7).replace(" ", " -- "),
    "tiny_words": " ".join(random_text(8).replace(" ", "")),
}


def _counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_duplicate_and_long_texts(spark):
    half_ngram = random_text(9, 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a " * 8,
        "a " * 9,
        "x\n x\nx\n \n \nx\r",
        half_ngram,
        half_ngram,
        half_ngram,
        half_ngram,
    ]
    texts += [
        f"{random_text(10, 400_000)} {random_text(10, 9)}",
        *LOW_QUALITY_TEXTS.values(),
    ]
    evaluated_df = evaluate_quality(documents(spark, texts), report=COUNT_COLUMNS)
    assert_rows(
        evaluated_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_rejects_matching_low_quality_text_and_keeps_prose(spark):
    text_at_threshold = f"{random_text(2, 9)} {random_text(3, 42)} {random_text(2, 9)}"
    docs_df = documents(
        spark,
        [
            *LOW_QUALITY_TEXTS.values(),
            random_text(1, 20),
            text_at_threshold,
            random_text(11, 5000),
            None,
        ],
    )
    reasons = [*LOW_QUALITY_TEXTS, None, None, None, "too_few_words"]
    expected = [
        (doc_id, reason is None, reason) for doc_id, reason in enumerate(reasons)
    ]
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert_rows(evaluate_quality(docs_df, rules).drop("text"), expected)


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    def make_rule(name, cost, min_words, max_words):
        def rejects(batch):
            sum(range(cost * 200_000))
            return (batch["n_words"] >= min_words) & (batch["n_words"] <= max_words)

        return QualityRule(name, rejects)

    rules = [
        make_rule("idle", 1, -1, -1),
        make_rule("dear", 100, 30, 89),
        make_rule("covered", 1, 0, 14),
        make_rule("wide", 1, 0, 49),
    ]
    docs_df = documents(spark, ("w " * length for length in range(100)))
    steps = plan_cascade(docs_df, [*rules, make_rule("narrow", 1, 90, 99)])
    first_three = [(step.rule.name, step.rejection_rate) for step in steps[:3]]
    assert first_three == [("wide", 0.5), ("narrow", 0.2), ("dear", 1)]


def test_rule_only_receives_documents_that_passed_earlier_rules(spark):
    def assert_no_short_texts(batch):
        assert batch["n_words"].min() >= 20
        return np.zeros(len(batch.texts), bool)

    cascade = [DEFAULT_RULES[0], QualityRule("second", assert_no_short_texts)]
    evaluated_df = evaluate_quality(
        documents(spark, ["short", random_text(1), None]), cascade, reorder=False
    )
    assert_rows(
        evaluated_df.select("doc_id", "kept"), [(0, False), (1, True), (2, False)]
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [random_text(1), random_text(1), ""], ids=[None, None, 1]),
        "kept",
        "rejected_by",
    )
    assert_rows(
        drop_low_quality(docs_df), to_sorted_tuples(docs_df.filter("doc_id IS NULL"))
    )
    assert_rows(evaluate_quality(docs_df).select("kept"), [(True,), (True,), (False,)])
    assert_rows(evaluate_quality(documents(spark, [])), [])
