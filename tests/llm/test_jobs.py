"""Integration tests for the corpus jobs and pipeline on Parquet tables."""

import hashlib
import os
from collections import Counter
from importlib import resources
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from millrace.llm import jobs
from millrace.llm.__main__ import main
from millrace.llm.sentence_pieces import DEFAULT_MODEL
from millrace.plans.catalog import get_result_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    near_duplicate_groups,
    random_text,
    with_conflicting_columns,
    remove_duplicate_lines,
    split_words,
)
from tests.support.events import table
from tests.support.results import assert_rows, assert_same_result, run_sql

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def _rows(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _read_texts(path: Path) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in _rows(path)}


def test_quality_counts_match_reference_sql_and_verdicts_match_labels(
    spark, sample_data
):
    verdicts = jobs.quality_verdicts(spark, str(sample_data)).toArrow()
    reference_sql = (
        resources.files("millrace.llm") / "sql" / "quality_counts.sql"
    ).read_text()
    assert_same_result(
        verdicts.drop_columns("kept"), run_sql(reference_sql, sample_data)
    )
    labelled_rows = verdicts.join(
        pq.read_table(sample_data / "labels.parquet"), "doc_id", join_type="inner"
    ).to_pylist()
    assert all(
        row["kept"] == (row["quality"] == 1 and not row["base_failed"])
        for row in labelled_rows
    )


def test_shared_lines_cli_output_matches_reference_sql(
    spark, sample_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "millrace.llm.__main__.build_session", lambda name, master: spark
    )
    main(["shared_lines", "--data", str(sample_data), "--output", f"{tmp_path}/result"])
    assert_same_result(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql(get_result_sql(jobs.shared_lines), sample_data),
    )


def test_source_mix_counts_words_and_samples_150_percent_of_corpus(spark, sample_data):
    word_counts = {
        doc_id: len(split_words(text))
        for doc_id, text in _read_texts(sample_data / "documents.parquet").items()
    }
    mixed_rows = jobs.source_mix(spark, str(sample_data)).collect()
    assert {row.doc_id: row.size for row in mixed_rows} == word_counts
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.001
    )


def test_piece_encoding_round_trips_all_documents(spark, sample_data):
    assert {
        row.round_trips
        for row in jobs.piece_encoding(spark, str(sample_data)).collect()
    } == {True}


def test_secret_report_has_one_row_per_document(spark, tmp_path):
    # Both credentials are fake test values.
    texts = [None, f"é token = '{'0a1b2c' * 4}' Zq3xV9_mK2pL7wN4tR8yB5cD1gH6"]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    table(spark, SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:2:35,hex:11:35"
    assert sorted(jobs.secret_report(spark, str(tmp_path)).collect()) == [
        (0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0, 0),
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},opaque:37:65",
            3,
            0,
        ),
    ]


def test_secret_report_keeps_spans_per_row_for_duplicate_and_null_ids(spark, tmp_path):
    # The credentials are fake test values.
    spans_by_text = {
        "passwd=k9Lm2Qx7Zt": "assign:0:17",
        "my token=p0Wv8Rr3Yb": "assign:3:19",
        "nothing here": "",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id in (1, None)
        for text in spans_by_text
    ] * 2
    table(spark, SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.secret_report(spark, str(tmp_path)).select("doc_id", "spans")
    assert_rows(report_df, [(doc_id, spans_by_text[text]) for doc_id, text, *_ in rows])


def test_toxicity_classifier_meets_recall_and_specificity_on_held_out_documents(
    spark, sample_data
):
    data_dir = sample_data.with_name("sf0.01")
    scores_df = jobs.toxicity_scores(spark, str(data_dir)).filter("held_out")
    labelled_rows = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in labelled_rows)
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 40 * confusion_matrix[0, 1]
    )


def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, sample_data, tmp_path
):
    encoded = corpus_pipeline.run(spark, str(sample_data), str(tmp_path)).collect()
    filtered, line_deduped, doc_deduped, mixed = (
        _read_texts(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert filtered.items() < _read_texts(sample_data / "documents.parquet").items()
    assert line_deduped == remove_duplicate_lines(filtered) != filtered
    assert doc_deduped == {
        doc_id: line_deduped[doc_id]
        for doc_id in near_duplicate_groups(line_deduped).values()
    }
    assert mixed.items() < doc_deduped.items()

    n_words = sum(len(split_words(mixed[row.doc_id])) for row in encoded)
    assert n_words == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in doc_deduped.values()), rel=0.05
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert all(
        row.token_ids == reference_tokenizer.encode(mixed[row.doc_id])
        for row in encoded
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            spark.read.parquet(str(tmp_path / name)).schema
            == table(spark, SCHEMA, []).schema
        )
        assert all(row["n_chars"] == len(row["text"]) for row in _rows(tmp_path / name))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, name, stage
):
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    clean_rows = [(20, random_text(1), "en", "a", 1)] * 2
    clean_rows += [
        (None, random_text(2), None, "a", None),
        (21, random_text(3, 50_000), "en", None, 1),
    ]
    docs_df = with_conflicting_columns(
        table(spark, SCHEMA, edge_case_rows + clean_rows),
        "size",
        "kept",
        "copies",
        "n_lines",
        "n_dropped",
    )
    result_df = stage(spark, docs_df, "")
    assert name == "piece_encoding" or result_df.columns == docs_df.columns
    assert {(row.doc_id, row["size"], row.n_lines) for row in result_df.collect()} >= {
        (doc_id, "stranger", "stranger") for doc_id in (20, 21, None)
    }
    assert stage(spark, table(spark, SCHEMA, []), "").collect() == []
