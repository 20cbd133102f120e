"""SentencePiece encoding and decoding of a text column, using shortest paths through a compiled transducer.

Both directions run row by row without a shuffle. The model is loaded once on the driver and serialised with the
tasks, so executors don't need access to the model file.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from millrace.llm.columns import with_struct_fields
from millrace.llm.transducer import PieceTransducer
from millrace.llm.words import slice_by_size, make_text_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger slices have a higher proportion of duplicate words, which makes encoding cheaper.
_SLICE_BYTES = 4 * 1024 * 1024
_SLICE_TOKENS = 250_000


def load_transducer(model_path: str | None = None) -> PieceTransducer:
    """Load and compile a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return PieceTransducer(path.read_bytes())


def encode_pieces(
    docs: DataFrame,
    transducer: PieceTransducer,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Encode each full text into piece ids in ``ids_column``, replacing any column with that name.

    Null text returns null and empty text returns an empty array. Special tokens such as ``<s>`` are treated as plain
    text. Rows are encoded independently, so duplicates are preserved and other columns have no effect. Empty input
    returns an empty result.
    """
    return docs.withColumn(
        ids_column,
        make_text_udf(transducer.encode, "array<int>", _SLICE_BYTES)(text_column),
    )


def decode_pieces(
    df: DataFrame,
    transducer: PieceTransducer,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each sequence of ids into ``text_column``, replacing any column with that name.

    This inverts :func:`encode_pieces` up to normalisation: the model's normalisation rules are not reversed, and the
    word boundary marker U+2581 decodes to a space. Null input returns null. See :meth:`PieceTransducer.decode` for the
    handling of ids that the encoder never produces.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            yield from _decode_in_slices(transducer, sequences)

    return df.withColumn(text_column, decode(ids_column))


def round_trip_pieces(
    docs: DataFrame, transducer: PieceTransducer, text_column: str = "text"
) -> DataFrame:
    """Add each text's ``token_ids`` and their ``decoded`` text, replacing any columns with those names.

    Equivalent to :func:`encode_pieces` followed by :func:`decode_pieces`, but each task needs only one Python worker
    and the ids are transferred between Python and the JVM only once.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = transducer.encode(texts)
        decoded = pa.concat_arrays(_decode_in_slices(transducer, ids))
        return pa.record_batch({"token_ids": ids, "decoded": decoded}).to_struct_array()

    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs, make_text_udf(round_trip, schema, _SLICE_BYTES)(text_column)
    )


def _decode_in_slices(
    transducer: PieceTransducer, sequences: pa.Array
) -> Iterator[pa.Array]:
    return map(
        transducer.decode,
        slice_by_size(sequences, sequences.value_lengths(), _SLICE_TOKENS),
    )
