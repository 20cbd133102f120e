import pytest

from millrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    near_duplicate_groups,
    random_text,
    word_shingles,
    with_conflicting_columns,
)
from tests.support.results import assert_rows
from tests.support.work import measure_task_metrics


def _make_edge_case_texts() -> list[str | None]:
    original = random_text(1, 100)
    shared_passage = random_text(2, 70)
    long_text = random_text(3, 30_000)
    edit_chain = [random_text(4, 120)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    # Jaccard similarity is exactly 0.75 for the first pair (30/40 shingles) and just below for the second (30/41).
    at_threshold = [
        random_text(5, 34),
        random_text(5, 44),
        random_text(6, 34),
        random_text(6, 45),
    ]
    return [
        *(replace_random_words(original, seed, 1 + seed % 4) for seed in range(40)),
        *(
            f"{random_text(100 + seed, 4 + seed)} {shared_passage}"
            for seed in range(40)
        ),
        *[original, original.upper().replace("É", "é"), original.replace(" ", "\n ")]
        * 3,
        *edit_chain,
        *at_threshold,
        *EDGE_CASE_TEXTS * 2,
        *(long_text, replace_random_words(long_text, 0, 300), long_text[:100_000]),
        *("a b c d", "a b c d e", "a b c d e f", "a a a a a", "a " * 50, "a a a a"),
    ]


@pytest.mark.parametrize("block_documents", [384, 6])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_documents):
    texts = _make_edge_case_texts()
    groups = near_duplicate_groups(dict(enumerate(texts)))
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_documents=block_documents)
    )
    assert_rows(
        result_df,
        [
            (doc_id, len(word_shingles(texts[doc_id])), group, doc_id == group)
            for doc_id, group in groups.items()
        ],
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text_a, text_b = random_text(1), random_text(2)
    docs_df = documents(
        spark,
        [text_a, text_a, text_a, text_b, text_b, text_a],
        ids=[-5, -5, 2, 2, 3, None],
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "component_id", "_dropped")
    expected = [
        (-5, -5, True),
        (-5, -5, True),
        (2, -5, False),
        (2, -5, False),
        (3, -5, False),
        (None, None, True),
    ]
    assert_rows(find_near_duplicates(docs_df).drop("n_shingles"), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(-5, "stranger"), (-5, "stranger"), (None, "stranger")],
    )


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicates(documents(spark, [])), [])


def test_shuffle_volume_scales_linearly_with_near_duplicate_group_size(spark):
    # Disable automatic broadcast joins so that both input sizes get the same plan.
    session = spark.newSession()
    small_block_config = SimilarityConfig(block_documents=8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def count_shuffled_rows(n_docs: int) -> int:
        docs_df = documents(
            session,
            (
                replace_random_words(random_text(1, 200), seed, 1)
                for seed in range(n_docs)
            ),
        )
        return measure_task_metrics(
            session, lambda: find_near_duplicates(docs_df, small_block_config).collect()
        ).rows_shuffled

    assert count_shuffled_rows(800) < 4.4 * count_shuffled_rows(200)
