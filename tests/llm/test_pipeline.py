"""End-to-end tests for the corpus pipeline: per-stage filtering, edge cases and resuming."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    random_words,
    text,
    with_colliding_columns,
)
from tillroll.llm.sentence_pieces import SentencePieces
from tillroll.llm.steps import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def source(spark, tmp_path) -> str:
    make_documents(spark, [text(99, 20)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, source):
    clean_rows = [
        (doc_id, f"{text(doc_id, 60)}\nRead more", "aa", "web", 0)
        for doc_id in range(10)
    ]
    rows = [
        *clean_rows,
        clean_rows[1],
        (10, None, "aa", None, None),
        (11, "12345 !!", "aa", "web", 8),
        (12, f"{text(0, 60)} again", "aa", "web", 0),
        (13, f"{text(13, 30)} {text(99, 20)}", "aa", "web", 0),
        (14, " ".join(random_words(14, 60, ["xy", "zw", "qj"])), "bb", "web", 0),
        (15, text(15, 100_000), None, "web", 0),
        (16, "read more", "aa", "web", 9),
        (None, text(17, 60), "aa", "web", 0),
    ]
    docs = with_colliding_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "n_lines", "kept"
    )
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        previous_docs = docs
        docs = stored(stage(spark, docs, source))
        dropped_df = previous_docs.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids[name] = [doc_id for (doc_id,) in collect_rows(dropped_df)]
    assert dropped_ids == {
        "language_id": [10, 11],
        "line_dedup": [16],
        "minhash_dedup": [1, 12],
        "decontamination": [13],
        "sentence_pieces": [],
    }
    decoded_df = docs.withColumn("decoded", SentencePieces(spark).decode("token_ids"))
    first_doc_df = decoded_df.filter("doc_id = 0").select(
        "decoded", "n_chars", "n_lines", "is_lossless"
    )
    assert collect_rows(first_doc_df) == [(text(0, 60), len(text(0, 60)), "mine", True)]
    assert collect_by_key(docs, "doc_id", "lang")[15] == "aa"
    assert_columns_preserved(docs)


def test_failed_run_resumes_after_last_completed_stage(
    spark, source, target, monkeypatch
):
    make_documents(spark, ["a", "b", "c"]).write.parquet(f"{source}/documents.parquet")

    def make_drop_stage(doc_id: int):
        return lambda _spark, docs, _source: docs.filter(F.col("doc_id") != doc_id)

    def failing_stage(_spark, docs, _source):
        return docs.withColumn("text", F.raise_error(F.lit("power cut")).cast("string"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(0)), ("second", failing_stage)],
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, source, target)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, source, target)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_drop_stage(1))],
    )
    assert collect_rows(corpus_pipeline.run(spark, source, target, resume=True)) == [
        (2, "c")
    ]


def test_empty_corpus_returns_empty_result(spark, source):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{source}/documents.parquet")
    result = corpus_pipeline.run(spark, source)
    assert result.columns[-3:] == ["token_ids", "n_tokens", "is_lossless"]
    assert result.isEmpty()
