import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from millrace.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_transducer,
    round_trip_pieces,
)
from millrace.llm.transducer import PieceTransducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.events import get_physical_plan
from tests.support.results import assert_rows


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def transducer():
    return load_transducer()


def _make_edge_case_texts(processor):
    """Build texts with competing and tied merges from concatenated pieces and single-character runs."""
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id) for piece_id in range(259, len(processor))
    ]
    concatenated = [
        "".join(rng.choices(pieces, k=rng.randint(1, 8))).replace("▁", " ")
        for _ in range(5000)
    ]
    char_runs = [
        "".join(c * rng.randint(1, 40) for c in rng.choices(" a=-.*#_\n", k=4))
        for _ in range(2000)
    ]
    return [
        *concatenated,
        *char_runs,
        *EDGE_CASE_TEXTS[1:],
        "<s> </s><unk><0x41>",
        "a▁ b▁",
        "𠀀ꙮ",
    ]


def _assert_matches_sentencepiece(model, texts):
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    transducer = PieceTransducer(model.SerializeToString())
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert transducer.decode(ids).to_pylist() == processor.decode(ids.to_pylist())
    assert transducer.encode(pa.array([None, ""])).to_pylist() == [None, []]


def test_shortest_path_encoding_and_decoding_match_sentencepiece(
    transducer, model_bytes
):
    processor = SentencePieceProcessor(model_proto=model_bytes)
    texts = _make_edge_case_texts(processor)
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert transducer.decode(ids).to_pylist() == processor.decode(ids.to_pylist())


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_normalization_matches_sentencepiece(model_bytes, rules, squeezes_spaces):
    model = ModelProto.FromString(model_bytes)
    normalizer_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_model.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = squeezes_spaces
    # Characters that normalization composes with adjacent ones, expands, maps to spaces or removes.
    alphabet = "aeEoé\u0301\u0302\u0323\u0344\u1100\u1161\u11a8ㄱㅏｶﾞﬁ①Ａ㍿¨ﷺ \u00a0\u3000▁\t\n\x00\x01\u200b\ufeff😀"
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(20_000)]
    _assert_matches_sentencepiece(model, [*texts, "".join(texts) * 5])


def test_consecutive_unknown_characters_become_one_piece_without_byte_fallback(
    model_bytes,
):
    model = ModelProto.FromString(model_bytes)
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    rng = random.Random(0)
    _assert_matches_sentencepiece(
        model,
        ["".join(rng.choices("𠀀ꙮ\n at", k=rng.randrange(9))) for _ in range(3000)],
    )


def test_unigram_path_score_matches_sentencepiece(model_bytes):
    # Assign synthetic scores so that the same vocabulary can be used as a unigram model.
    model = ModelProto.FromString(model_bytes)
    rng = random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece in model.pieces[259:]:
        piece.score = -rng.randrange(64, 1024) / 64
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = _make_edge_case_texts(processor)
    encoded = (
        PieceTransducer(model.SerializeToString()).encode(pa.array(texts)).to_pylist()
    )
    for actual_ids, expected_ids in zip(encoded, processor.encode(texts), strict=True):
        assert processor.decode(actual_ids) == processor.decode(expected_ids)
        assert sum(map(processor.get_score, actual_ids)) == sum(
            map(processor.get_score, expected_ids)
        )


def test_edge_case_duplicate_and_long_texts_round_trip_without_shuffle(
    spark, transducer
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(1, 200_000),
        "漢字かな" * 50_000,
        "x" * 5000,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    decoded_df = decode_pieces(
        encode_pieces(docs_df, transducer), transducer, text_column="decoded"
    )
    assert_rows(decoded_df.select("doc_id", "decoded"), enumerate(texts))
    assert (
        decoded_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(decoded_df)
    )
    assert_rows(
        decode_pieces(encode_pieces(documents(spark, []), transducer), transducer), []
    )


def test_single_pass_round_trip_matches_encode_then_decode(spark, transducer):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(1, 200_000)]),
        "token_ids",
        "decoded",
    )
    single_pass_df = round_trip_pieces(docs_df, transducer)
    assert get_physical_plan(single_pass_df).count("over_texts(") == 1
    two_pass_df = decode_pieces(
        encode_pieces(docs_df, transducer), transducer, text_column="decoded"
    )
    assert single_pass_df.toArrow().sort_by("doc_id") == two_pass_df.toArrow().sort_by(
        "doc_id"
    )
    assert_rows(round_trip_pieces(documents(spark, []), transducer), [])


def test_decode_handles_control_and_invalid_token_ids(transducer):
    word_ids = transducer.encode(pa.array(["hi"]))[0].as_py()
    sequences = pa.array(
        [[1, *word_ids, 2], [None], [-1], [10**6], [3 + 0xFF], [], None],
        pa.list_(pa.int32()),
    )
    assert transducer.decode(sequences).to_pylist() == [
        "hi",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
        "\ufffd",
        "",
        None,
    ]


def test_rejects_unsupported_model(model_bytes):
    model = ModelProto.FromString(model_bytes)
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceTransducer(model.SerializeToString())
