"""Encode text to SentencePiece token ids and decode it again, per row and without a shuffle."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.functions.text import or_empty
from tillroll.llm.piece_model import PieceModel
from tillroll.llm.steps import make_arrow_udf, broadcast_model, temp_column_name

DEFAULT_MODEL = "piece_bpe_32k.model"


class SentencePieces:
    """Column functions for encoding and decoding that match the sentencepiece library's output.

    `model_file` is read on the driver and defaults to `DEFAULT_MODEL` in the directory set by the
    TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, model_file: str | None = None):
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = broadcast_model(spark, PieceModel(model_file))
        self._encode = make_arrow_udf(
            spark, lambda texts: model.value.encode(texts), "array<int>"
        )
        self._decode = make_arrow_udf(
            spark, lambda ids: model.value.decode(ids), "string"
        )

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, model.value.decode(ids)], ["ids", "decoded"]
            )

        self._round_trip = make_arrow_udf(
            spark, encode_and_decode, "ids array<int>, decoded string"
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text without BOS or EOS ids. Null or empty text gives an empty array."""
        return self._encode(F.make_valid_utf8(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text.

        A null array gives an empty string. Null or out-of-vocabulary ids map to the unknown piece.
        """
        return self._decode(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in a single Python worker, returning a struct of `ids` and `decoded`."""
        return self._round_trip(F.make_valid_utf8(text))


def with_token_ids(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Tokenize `text` and add `token_ids`, `n_tokens` and `is_lossless`.

    `is_lossless` is true if the ids decode back to the original text. Each row is encoded
    independently and without truncation, regardless of its id or any duplicates. Null or empty text
    has no tokens. Tied merges are applied left to right. Other columns are preserved, but existing
    columns with the output names are overwritten. Empty input returns an empty result.
    """
    temp_name = temp_column_name()
    tokenizer = SentencePieces(documents.sparkSession, model_file)
    result = F.col(temp_name)
    new_columns = {
        "token_ids": result["ids"],
        "n_tokens": F.size(result["ids"]).cast("long"),
        "is_lossless": result["decoded"] == or_empty("text"),
    }
    return (
        documents.withColumn(temp_name, tokenizer.round_trip("text"))
        .withColumns(new_columns)
        .drop(temp_name)
    )
