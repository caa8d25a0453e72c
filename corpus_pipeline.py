"""Five-stage pipeline from raw documents to training tokens, each stage feeding the next.

Every stage except the last preserves its input columns. Inputs may contain nulls in any column,
empty or very long texts, duplicate rows or no rows; each stage documents its edge-case handling.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.language_id import drop_unidentified, fit_languages
from tillroll.llm.line_dedup import drop_common_lines
from tillroll.llm.minhash import MinHash
from tillroll.llm.minhash_dedup import drop_near_duplicates
from tillroll.llm.queries import read_table
from tillroll.llm.sentence_pieces import with_token_ids
from tillroll.llm.steps import releasing_shuffles
from tillroll.session import build_session
from tillroll.storage.warehouse import Warehouse


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop unidentified documents.

    Null texts and texts without letters are dropped. A null `lang` is filled with the prediction,
    with ties broken by name. Duplicate rows all count in training and are kept or dropped together.
    """
    return drop_unidentified(docs, fit_languages(docs), min_score=0.5)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute `n_chars`.

    A document is dropped if this removes all its words, but null and empty texts are kept.
    Duplicate rows are counted once.
    """
    # Pack the input columns into a struct to avoid collisions with columns the operator adds.
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    n_chars = F.length("text").cast("long")
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    cleaned_df = drop_common_lines(packed_df, min_documents=10)
    filtered_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Documents without words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the documents that contain a passage from the `benchmark` table.

    Null and empty texts are kept, regardless of nulls in other columns. Duplicate rows are kept or
    dropped together. A passage with exactly the maximum allowed word substitutions still matches.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece `token_ids` for each text and decode them to verify a lossless round trip.

    All rows are kept. Null and empty texts have no token ids. Existing columns with the same names
    as the added columns are overwritten.
    """
    return with_token_ids(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_common_lines),
    ("minhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_overlaps),
    ("sentence_pieces", encode_pieces),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on the `documents` table, writing each output to `<target>/<stage>`.

    The target defaults to a new path in the shared directory. A target with existing output raises
    FileExistsError unless `resume` is set, in which case completed stages are skipped. Resuming
    assumes that the output comes from an interrupted run on the same input.
    """
    warehouse = Warehouse(spark, target)
    if not resume and any(warehouse.has(name) for name, _ in STAGES):
        raise FileExistsError(
            f"{target} holds an earlier run; resume it or name another folder"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        resume = resume and warehouse.has(name)
        if resume:
            docs = warehouse.read(name)
        else:
            output_df = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                docs = warehouse.replace(name, output_df)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "--source", required=True, help="folder of the documents and benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on after the last finished stage"
    )
    args = parser.parse_args(argv)
    spark = build_session("tillroll corpus pipeline")
    run(spark, args.source, args.target, args.resume)
    for name, _ in STAGES:
        print(f"{name}: {Warehouse(spark, args.target).read(name).count()} documents")


if __name__ == "__main__":
    main()
