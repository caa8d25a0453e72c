"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are quantised, so scores are integers and ties are exact. Two searches run over tiles of
anchors and candidates, each using threshold joins that lower the threshold until enough rows are
found. The first finds positives within the anchor's label. Their scores define the score windows
in which the second finds negatives. Each tile returns only its top k, and the results are merged.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_to_false
from tillroll.llm.arrays import expand_ranges
from tillroll.llm.steps import stored
from tillroll.llm.threshold_join import LARGEST_SCORE, top_k_per_window
from tillroll.operators.ranking import first_per_group, top_per_group
from tillroll.operators.tiles import search_in_tiles, with_shard


@dataclass(frozen=True)
class MiningConfig:
    """Parameters for hard negative mining.

    Each component x is quantised to floor(`scale` * x). Each anchor gets its top `positives`, and
    each positive its top `negatives` among rows scoring from `min_percent` to `max_percent` of the
    positive's score. The upper bound excludes rows that are likely mislabelled positives. A task
    holds at most about `shard_rows` rows and `block_rows` anchors.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    shard_rows: int = 50_000
    block_rows: int = 20_000


def _to_int_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def _search_shard(
    block: pa.Table, shard: pa.Table, differing: str, count: int
) -> pa.Table:
    """Return the top `count` shard rows in each anchor's score `windows`.

    Rows that match the anchor on the `differing` column are excluded.
    """
    shard = shard.sort_by("vec_id")
    windows = block["windows"].combine_chunks()
    sizes = windows.value_lengths().to_numpy()
    shape = (len(block), sizes.max())
    indices = expand_ranges(np.zeros(len(block), int), sizes)
    lower_bounds = np.ones(shape, np.int64)
    upper_bounds = np.zeros(shape, np.int64)
    lower_bounds[indices], upper_bounds[indices] = windows.flatten().flatten()

    all_values = pa.concat_arrays([*block[differing].chunks, *shard[differing].chunks])
    anchor_codes, shard_codes = np.split(
        all_values.dictionary_encode().indices.to_numpy(), [len(block)]
    )
    matches = top_k_per_window(
        _to_int_matrix(block["vector"]),
        lower_bounds,
        upper_bounds,
        _to_int_matrix(shard["vector"]),
        lambda anchors: shard_codes[:, None] != anchor_codes[anchors],
        count,
    )
    anchor, window, row, score = np.hstack([np.zeros((4, 0), np.int64), *matches])
    return pa.table(
        {
            "anchor_id": block["vec_id"].take(anchor),
            "window": window,
            "vec_id": shard["vec_id"].take(row),
            "score": score,
        }
    )


def _top_k_per_window(
    anchors: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    differing: str,
    count: int,
    config: MiningConfig,
) -> DataFrame:
    matches = search_in_tiles(
        anchors,
        stored(with_shard(candidates, join_keys, ["vec_id"], config.shard_rows)),
        scope=join_keys,
        probe_key=["vec_id"],
        block_rows=config.block_rows,
        search=partial(_search_shard, differing=differing, count=count),
        schema="anchor_id long, window long, vec_id long, score long",
    )
    return top_per_group(
        matches, ["anchor_id", "window"], [F.desc("score"), "vec_id"], count
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    def apply_scale(value: Column) -> Column:
        return value.cast("double") * scale

    # Spark orders NaN above every number, so this check also rejects NaN.
    in_range = F.forall(
        "embedding", lambda value: F.abs(apply_scale(value)) < float(LARGEST_SCORE)
    )
    quantised = embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & in_range
    ).select(
        F.col("vec_id").cast("long"),
        "label",
        F.transform("embedding", lambda value: F.floor(apply_scale(value))).alias(
            "vector"
        ),
        F.size("embedding").alias("size"),
        null_to_false(is_anchor).alias("is_anchor"),
    )
    return stored(
        first_per_group(quantised, ["vec_id"], ["label", "vector", F.desc("is_anchor")])
    )


def _score_window(low: Column, high: Column) -> Column:
    return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))


def _negative_score_window(score: Column, config: MiningConfig) -> Column:
    one_percent = score.cast("decimal(19,0)") / 100
    return _score_window(
        F.ceil(one_percent * config.min_percent),
        F.floor(one_percent * config.max_percent),
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig | None = None
) -> DataFrame:
    """Mine training triplets for the (`vec_id`, `embedding`, `label`) rows matching `is_anchor`.

    Returns `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and
    `negative_score`. The result is exact, ranked by descending score with ties broken by smaller
    id. An anchor with too few positives or negatives gets those available, and a positive that
    scores below zero gets no negatives.

    A row is excluded if its id, label or vector is null, or a component is null, non-finite or
    too large for a 64-bit integer. Pairs whose score is that large are also excluded. Zero and
    empty vectors score 0, and only vectors of equal dimension are compared. Rows are deduplicated
    by id, keeping the smallest by label and vector. Other columns are ignored, and empty input
    gives an empty result.
    """
    config = config or MiningConfig()
    candidates = _quantise_embeddings(embeddings, is_anchor, config.scale)
    anchors = candidates.filter("is_anchor").drop("is_anchor")
    candidates = candidates.drop("is_anchor")

    full_range = F.array(_score_window(F.lit(-LARGEST_SCORE), F.lit(LARGEST_SCORE)))
    queries = anchors.withColumn("windows", full_range)
    matches = _top_k_per_window(
        queries, candidates, ["size", "label"], "vec_id", config.positives, config
    )
    positives_agg = F.sort_array(F.collect_list(F.struct("vec_id", "score"))).alias(
        "positives"
    )
    positives = stored(matches.groupBy("anchor_id").agg(positives_agg))

    negative_windows = F.transform(
        "positives", lambda positive: _negative_score_window(positive["score"], config)
    )
    windows = positives.select("anchor_id", negative_windows)
    queries = anchors.join(windows.toDF("vec_id", "windows"), "vec_id")
    matches = _top_k_per_window(
        queries, candidates, ["size"], "label", config.negatives, config
    )
    positive = F.get("positives", F.col("window").cast("int"))
    return matches.join(positives, "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        F.col("rank_no").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _exact_dot_product(left: str, right: str) -> Column:
    """Return the dot product of two integer vectors, or null if it overflows 64 bits."""
    decimal_type = "decimal(38,0)"
    terms = F.zip_with(
        left,
        right,
        lambda x, y: F.try_multiply(x.cast(decimal_type), y.cast(decimal_type)),
    )
    total = F.aggregate(
        terms, F.lit(0).cast(decimal_type), lambda acc, term: F.try_add(acc, term)
    )
    return total.try_cast("long")


def mine_for_pairs(
    embeddings: DataFrame, pairs: DataFrame, config: MiningConfig | None = None
) -> DataFrame:
    """Like `mine_hard_negatives`, for known `pairs` (`anchor_id`, `positive_id`) such as clicks.

    Each pair is searched independently, so an anchor may have any number of positives, of any
    label. Negatives have a different label from the anchor and are never the pair's own positive;
    to exclude all rows relevant to an anchor, give them its label. Pairs are deduplicated. A pair
    is dropped if an id is null or has no valid embedding row, or its vectors differ in dimension.
    Other columns are ignored, and either input may be empty.
    """
    config = config or MiningConfig()
    pair_cols = ["anchor_id", "positive_id"]
    candidates = _quantise_embeddings(embeddings, F.lit(False), config.scale).drop(
        "is_anchor"
    )
    positive_vectors = candidates.select("vec_id", "size", "vector").toDF(
        "positive_id", "size", "partner"
    )
    scored_pairs = stored(
        pairs.select(*[F.col(name).cast("long") for name in pair_cols])
        .distinct()
        .join(candidates.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
        .join(positive_vectors, ["positive_id", "size"])
        .withColumn("positive_score", _exact_dot_product("vector", "partner"))
        .withColumn("pair_no", F.monotonically_increasing_id())
        .drop("partner")
    ).dropna(subset="positive_score")

    windows = F.array(_negative_score_window(F.col("positive_score"), config)).alias(
        "windows"
    )
    queries = scored_pairs.select(
        F.col("pair_no").alias("vec_id"), "label", "vector", "size", windows
    )
    # Fetch one extra match, since a window may contain the pair's own positive.
    matches = _top_k_per_window(
        queries, candidates, ["size"], "label", config.negatives + 1, config
    )
    negatives = (
        matches.select("anchor_id", "vec_id", "score")
        .toDF("pair_no", "negative_id", "negative_score")
        .join(scored_pairs.select("pair_no", *pair_cols, "positive_score"), "pair_no")
        .filter(F.col("negative_id") != F.col("positive_id"))
    )
    order_by = [F.desc("negative_score"), "negative_id"]
    return top_per_group(negatives, ["pair_no"], order_by, config.negatives).select(
        *pair_cols,
        F.col("rank_no").alias("rank"),
        "negative_id",
        "positive_score",
        "negative_score",
    )
