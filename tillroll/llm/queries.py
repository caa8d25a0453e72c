"""Jobs that run the corpus operators on the tables in a source directory.

Jobs that rewrite text report each result as a count and a digest, which is enough to compare two
runs. Call the operator directly to get the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import or_empty
from tillroll.llm.decontamination import mark_contaminated
from tillroll.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors
from tillroll.llm.html_extraction import fit_content_weights, with_main_text
from tillroll.llm.language_id import fit_languages, with_language
from tillroll.llm.line_dedup import drop_common_lines
from tillroll.llm.minhash import MinHash
from tillroll.llm.minhash_dedup import near_duplicate_groups
from tillroll.llm.nearest_neighbours import build_index, nearest_neighbours
from tillroll.llm.sentence_pieces import SentencePieces
from tillroll.llm.substring_dedup import remove_repeated_substrings
from tillroll.llm.words import words
from tillroll.session import get_parallelism
from tillroll.storage import files

# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from the source directory.

    A single small file would be processed by one task, so it is repartitioned for parallelism.
    """
    path = f"{source}/{table_name}.parquet"
    df = spark.read.parquet(path)
    size = files.file_size(spark, path)
    return (
        df.repartition(get_parallelism(spark))
        if size and size <= ROW_GROUP_BYTES
        else df
    )


def _sha256(text: Column) -> Column:
    return F.sha2(or_empty(text), 256)


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), ForestConfig(min_cosine=0.93)
    )


def sentence_piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    tokenizer = SentencePieces(spark)
    documents = read_table(spark, source, "documents")
    token_ids = F.col("trip.ids")
    return documents.select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        _sha256(F.array_join(token_ids.cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("trip.decoded")).alias("decoded_sha256"),
    )


def minhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    documents = read_table(spark, source, "documents")
    return near_duplicate_groups(documents, MinHash(shingle_words=3, min_percent=85))


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove 35-word spans that occur more than once and summarise each document's result."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, source, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_removed", words("text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(F.array_join("kept", " ")).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    extracted = with_main_text(pages, fit_content_weights(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def common_lines(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines that appear in ten or more documents and summarise each document's result."""
    cleaned = drop_common_lines(
        read_table(spark, source, "documents"), min_documents=10
    )
    digest = _sha256(F.col("text")).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two mismatched words."""
    documents = read_table(spark, source, "documents")
    flagged = mark_contaminated(documents, read_table(spark, source, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_overlaps")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding a 25% holdout set (`held_out`) from training.

    Documents with a null id are in neither the training set nor the holdout set.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    documents = read_table(spark, source, "documents")
    predictions = with_language(documents, fit_languages(documents.filter(fold != 2)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding with an id divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return nearest_neighbours(queries, build_index(embeddings), count=10)
