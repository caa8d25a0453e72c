"""Predict a line item's category from its text.

The features are the product name, its words, the brand, and the words printed on the receipt,
both in full and as stems. Each feature votes for categories in proportion to how often it
co-occurs with them, and the category with the most votes is predicted. The model is a table of
votes, so training is a grouped count, scoring is a join, and neither the vocabulary nor the model
has to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_words
from tillroll.models import staging
from tillroll.operators import voting
from tillroll.operators.aggregates import with_group_totals
from tillroll.operators.joins import spread
from tillroll.storage.scratch import as_table, checkpoint

TEXT_COLUMNS = ["normalized_name", "normalized_brand", "item_name"]
# Point-of-sale systems abbreviate words to about this many letters.
STEM_LENGTH = 4
# Votes are scaled to integers so that their sums do not depend on row order.
VOTE_SCALE = 1_000_000
# Sentinel feature that stores the most common category, used for lines with no known features.
FALLBACK_FEATURE = ""


def split_lines(
    raw_lines: DataFrame,
    raw_receipts: DataFrame,
    dim_category: DataFrame,
    test_from: date,
) -> DataFrame:
    """Return the valid lines with a `line_role` and, unless it is 'missing', a `given_category`.

    Lines with a known category are 'training' if created before `test_from`, and 'test' otherwise.
    """
    lines = staging.filter_by_completed_receipts(
        staging.clean_line_items(raw_lines), raw_receipts
    )
    categories = dim_category.select(F.col("granular_category").alias("given_category"))
    is_labelled = staging.is_product_line() & F.isnotnull("given_category")
    role = (
        F.when(is_labelled & (F.col("created_at").cast("date") >= test_from), "test")
        .when(is_labelled, "training")
        .when(F.isnull("granular_category") & ~F.col("is_deposit"), "missing")
    )
    return (
        lines.join(
            categories, F.col("granular_category") == F.col("given_category"), "left"
        )
        .withColumn("line_role", role)
        .dropna(subset="line_role")
    )


def _with_text_key(lines: DataFrame) -> DataFrame:
    """Add `text_key`, a compact hash of the text columns."""
    return lines.withColumn(
        "text_key", F.unhex(F.md5(F.to_json(F.array(*TEXT_COLUMNS))))
    )


def _top_category(value_col: str) -> Column:
    """Return the category with the highest `value_col`, breaking ties by ascending name."""
    return F.min(F.struct(-F.col(value_col), "category"))["category"]


def _extract_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each row into its distinct text features (`clue`).

    The output retains `keep_cols`, which may include the derived `text_key`.
    """
    name = F.col("_name")
    brand = F.col("_brand")
    stems = F.col("_stems")

    def extract(feature_type: str, text: Column, pattern: str) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern))
        return F.struct(
            F.lit(feature_type).alias("_kind"),
            F.array_distinct(matches).alias("_values"),
        )

    feature_groups = F.array(
        extract("name:", name, r"(.+)"),
        extract("product:", F.concat_ws("/", brand, name), r"^(.+/.+)"),
        extract("first word:", name, r"^(\S+)"),
        extract("word:", name, r" (\S+)"),
        extract("brand:", brand, r"(.+)"),
        extract("printed:", F.col("_printed"), rf"(\S{{{STEM_LENGTH + 1},}})"),
        extract("stem:", stems, r"(\S+)"),
        extract("stems:", stems, r"(?<!\S)(?=(\S+ \S+))"),
    )
    normalized = spread(_with_text_key(df), "text_key").withColumns(
        {
            "_name": normalize_words("normalized_name"),
            "_brand": normalize_words("normalized_brand"),
            "_printed": normalize_words("item_name"),
            "_stems": F.regexp_replace(
                normalize_words("item_name"), rf"(\S{{{STEM_LENGTH}}})\S+", "$1"
            ),
        }
    )
    return (
        normalized.select(*keep_cols, F.inline(feature_groups))
        .withColumn("_value", F.explode("_values"))
        .select(*keep_cols, F.concat("_kind", "_value").alias("clue"))
    )


def train(lines: DataFrame) -> DataFrame:
    """Build the model from labelled lines: one `vote` per feature (`clue`) and `category`."""
    examples = lines.groupBy(
        *TEXT_COLUMNS, F.col("given_category").alias("category")
    ).count()
    examples = checkpoint(examples)
    counts = _extract_features(examples, "category", "count").groupBy(
        "clue", "category"
    )
    counts = with_group_totals(
        counts.agg(F.sum("count").alias("lines")),
        ["clue"],
        F.sum("lines").alias("clue_lines"),
    )
    # Add 1 to the denominator so that a feature seen once has half the weight of a frequent one.
    share = F.col("lines") / (F.col("clue_lines") + 1)
    votes = counts.select("clue", "category", F.floor(share * VOTE_SCALE).alias("vote"))
    category_counts = examples.groupBy("category").agg(F.sum("count").alias("lines"))
    return votes.union(
        category_counts.agg(F.lit(FALLBACK_FEATURE), _top_category("lines"), F.lit(0))
    )


def predict(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category` and its `confidence`, which is its share of the votes.

    Lines with identical text are scored once. The category is null only for an untrained model.
    """
    features = _extract_features(
        as_table(lines.select(*TEXT_COLUMNS).distinct()), "text_key"
    )
    predictions = voting.select_top_categories(
        features, model.filter(F.col("clue") != FALLBACK_FEATURE), "text_key"
    ).select(
        "text_key",
        F.col("category").alias("predicted_category"),
        # Smooth by one feature's full weight so that sparse evidence cannot give high confidence.
        (F.col("votes") / (F.col("all_votes") + VOTE_SCALE)).alias("confidence"),
    )
    fallback_category = (
        model.filter(F.col("clue") == FALLBACK_FEATURE).select("category").scalar()
    )
    return (
        _with_text_key(lines)
        .join(predictions, "text_key", "left")
        .withColumn(
            "predicted_category", F.coalesce("predicted_category", fallback_category)
        )
        .fillna(0.0, "confidence")
        .drop("text_key")
    )
