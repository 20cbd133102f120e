import random

import numpy as np
import pytest

from millrace.llm.cuckoo import CuckooFilter, FilterFullError
from millrace.llm.line_dedup import LineIndex, deduplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    remove_duplicate_lines,
)
from tests.support.results import assert_rows, to_sorted_tuples

FOOTER = "All rights reserved"


def _pages(ids, n_distinct):
    lines = [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        "nine long",
        "ten, long!",
        "😀" * 9,
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "",
    ]
    lines += [random_text(seed, 4) for seed in range(n_distinct)]
    return {
        doc_id: "\n".join(random.Random(doc_id).choices(lines, k=9)) for doc_id in ids
    }


def _make_docs_df(spark, texts):
    return documents(spark, texts.values(), texts)


def _assert_deduplicates(spark, index, texts):
    assert_rows(
        index.deduplicate(_make_docs_df(spark, texts)).select("doc_id", "text"),
        remove_duplicate_lines(texts).items(),
    )


def test_deduplication_matches_reference_including_edge_case_and_long_texts(spark):
    long_text = "\n".join(f"line number {number}" for number in range(60_000))
    texts = _pages(range(40), 60) | dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text[500_000:], long_text], 100
        )
    )
    _assert_deduplicates(
        spark, LineIndex.build(_make_docs_df(spark, texts), n_shards=5), texts
    )


def test_line_counts_with_duplicate_ids_null_ids_and_conflicting_columns(spark):
    double_footer = f"{FOOTER}\n{FOOTER}"
    unique_line = "only in one document"
    docs_df = documents(
        spark,
        [
            double_footer,
            f"{unique_line}\n{FOOTER}",
            f"{double_footer}\n{unique_line}",
            double_footer,
            FOOTER,
            None,
        ],
        [1, 2, 2, 3, None, 4],
    )
    result_df = deduplicate_lines(
        docs_df := with_conflicting_columns(docs_df, "n_dropped", "lines", "version")
    )
    assert result_df.columns == [*docs_df.columns, "n_lines"]
    expected = [
        (1, double_footer, 2, 0),
        (2, unique_line, 2, 1),
        (2, unique_line, 3, 2),
        (3, "", 2, 2),
        (None, FOOTER, 1, 0),
        (4, None, 1, 0),
    ]
    assert_rows(result_df.select("doc_id", "text", "n_lines", "n_dropped"), expected)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    initial_texts = _pages(range(10, 16), 5)
    new_texts = _pages([*range(5), 15, *range(20, 120)], 400)
    LineIndex.build(_make_docs_df(spark, initial_texts), n_shards=3).save(str(tmp_path))
    index_after_insert = LineIndex.load(spark, str(tmp_path)).insert(
        _make_docs_df(spark, new_texts)
    )
    _assert_deduplicates(spark, index_after_insert, initial_texts | new_texts)

    remaining_texts = {
        doc_id: text
        for doc_id, text in (initial_texts | new_texts).items()
        if doc_id % 4 == 3
    }
    index_after_delete = index_after_insert.delete(
        spark.range(200).filter("id % 4 != 3").toDF("doc_id")
    )
    _assert_deduplicates(spark, index_after_delete, remaining_texts)
    assert_rows(
        index_after_delete.counts,
        to_sorted_tuples(LineIndex.build(_make_docs_df(spark, remaining_texts)).counts),
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.buckets, np.uint16))
        for row in index_after_delete.filters.collect()
    )
    assert n_fingerprints == index_after_delete.counts.filter("n_documents > 1").count()


def test_empty_index_supports_deduplicate_and_insert(spark):
    empty_index = LineIndex.build(documents(spark, []))
    _assert_deduplicates(spark, empty_index, {})
    _assert_deduplicates(
        spark,
        empty_index.insert(_make_docs_df(spark, {1: FOOTER, 2: FOOTER})),
        {1: FOOTER, 2: FOOTER},
    )


def test_cuckoo_filter_has_no_false_negatives_few_false_positives_and_supports_removal():
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 90_000)
    )
    cuckoo_filter = CuckooFilter(CuckooFilter.of(members).to_bytes())
    assert (
        cuckoo_filter.may_contain(members).all()
        and cuckoo_filter.may_contain(non_members).mean() < 0.001
    )
    cuckoo_filter.remove(members[::2])
    assert (
        cuckoo_filter.may_contain(members[1::2]).all()
        and cuckoo_filter.may_contain(members[::2]).mean() < 0.001
    )
    with pytest.raises(FilterFullError):
        CuckooFilter.of(members[:10]).add(non_members[:100])
