"""Incremental master data loop: each run labels lines from stored mappings and learns new ones.

A run merges into four tables and reads only their pre-run snapshots, so a retry after a failure
between merges never sees its own writes. Product observations are stored as running aggregates,
so a run reads only its own lines but still learns from the full history.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.functions.text import lower_and_strip, is_non_empty
from tillroll.master_data import brand_matching, brand_names, categories
from tillroll.master_data.brand_matching import ALIAS_KEY
from tillroll.master_data.resolution import KNOWN_ALIASES, PRODUCT_LOOKUP, MasterData
from tillroll.models import staging
from tillroll.session import run_concurrently
from tillroll.storage import files
from tillroll.storage.keyed_table import TOMBSTONE_COLUMN
from tillroll.storage.scratch import as_table
from tillroll.storage.warehouse import Warehouse

PRODUCT_KEY = "normalized_name"
LINE_COLUMNS = [
    "transaction_id",
    "input_brand",
    PRODUCT_KEY,
    "granular_category",
    "parent_category",
]
LABEL_COLUMNS = [
    "master_brand",
    "resolved_by",
    "granular_category",
    "parent_category",
    "category_source",
]


class LearningLoop:
    """Maintains the label, alias, product lookup and observation tables in a dedicated `warehouse`.

    Stored labels are immutable. A mapping that conflicts with later lines is not updated
    automatically: `disputes` reports it for review, and only `overrule_learned` replaces it.
    """

    def __init__(self, master: MasterData, warehouse: Warehouse):
        self.master = master
        self.sources = master.sources
        self.warehouse = warehouse
        run_partition = F.col("run_no").cast("string")
        self.labels = warehouse.keyed(
            "labelled_lines", ["transaction_id"], run_partition
        )
        self.aliases = warehouse.keyed(KNOWN_ALIASES, ALIAS_KEY)
        self.products = warehouse.keyed(PRODUCT_LOOKUP, [PRODUCT_KEY])
        self.sightings = warehouse.bucketed("product_sightings", [PRODUCT_KEY])

    def adopt_hand_kept(self) -> None:
        """Insert the manual aliases and product categories missing from the stored tables."""
        products = categories.decided_products(
            self.sources.lookup("product_categories")
        )
        manual_rows = {
            self.aliases: brand_matching.manual_aliases(self.sources["brand_aliases"]),
            self.products: products.withColumn("origin", F.lit("file")),
        }
        spark = self.sources.spark
        run_concurrently(
            spark, lambda table: table.insert_missing(manual_rows[table]), manual_rows
        )

    def overrule_learned(self) -> None:
        """Override learned mappings with the manual lookups for all future runs.

        Manual product categories replace learned ones. A learned alias is deleted if the lookups
        ignore its text or map it to another brand, or if its brand is no longer in the master.
        """
        learned = self.products.read().filter(F.col("origin") == "learned")
        manual = categories.decided_products(self.sources.lookup("product_categories"))
        corrections = manual.join(learned, PRODUCT_KEY, "left_semi")
        self.products.merge(corrections.withColumn("origin", F.lit("file")))
        self.aliases.merge(
            self._overruled_aliases().withColumn(TOMBSTONE_COLUMN, F.lit(True))
        )

    def labels_in_hindsight(self, raw_lines: DataFrame) -> DataFrame:
        """Recompute labels using the current mappings, without updating the loop's state."""
        texts = as_table(brand_names.count_lines_by_brand(raw_lines))
        aliases = self.aliases.read()
        brands = self._brands(texts, aliases)
        return self._labelled(self._staged(raw_lines), brands, self.products.read())

    def disputes(self, staged_lines: DataFrame) -> DataFrame:
        """Return active learned categories that overrode a different extracted category.

        Only lines labelled after the category was learned are counted. `rival_category` is the most
        frequent conflicting category, with ties broken alphabetically.
        """
        mapping_keys = [PRODUCT_KEY, "learned_category"]
        category = F.col("granular_category")
        learned_category = category.alias("learned_category")
        line_count = F.col("lines")
        relabelled = self.labels.read().filter(F.col("category_source") == "learned")
        category_counts = (
            relabelled.select("transaction_id", "run_no", learned_category)
            .join(staged_lines, "transaction_id")
            .groupBy(*mapping_keys, category)
            .agg(F.min("run_no").alias("run_no"), F.count("*").alias("lines"))
        )
        is_match = category == F.col("learned_category")
        is_conflict = is_non_empty("granular_category") & ~is_match
        top_conflict = F.min(F.when(is_conflict, F.struct(-line_count, category)))
        conflict_stats = category_counts.groupBy(*mapping_keys).agg(
            F.min("run_no").alias("first_run_no"),
            or_zero(F.sum(F.when(is_match, line_count))).alias("agreeing_lines"),
            F.sum(F.when(is_conflict, line_count)).alias("overruled_lines"),
            top_conflict["granular_category"].alias("rival_category"),
            F.max(F.when(is_conflict, line_count)).alias("rival_lines"),
        )
        active_mappings = self.products.read().filter(F.col("origin") == "learned")
        return (
            conflict_stats.dropna(subset="overruled_lines")
            .join(
                active_mappings.select(PRODUCT_KEY, learned_category),
                mapping_keys,
                "left_semi",
            )
            .withColumn("is_outvoted", F.col("rival_lines") > F.col("agreeing_lines"))
        )

    def catch_up(self, raw_lines: DataFrame, run_starts: Sequence[date]) -> None:
        """Split the lines into runs at each date in `run_starts` and process them in order.

        Lines are assigned by `created_at`, with nulls in the first run. Completed runs are skipped,
        so `run_starts` that differ from those of an earlier call raise a ValueError.
        """
        spark = self.sources.spark
        schedule_path = self.warehouse.path("run_starts.txt")
        schedule = " ".join(map(str, run_starts))
        if list(run_starts) != sorted(run_starts):
            raise ValueError(f"the runs must begin in order, not on {schedule}")
        if not files.exists(spark, schedule_path):
            files.write_text(spark, schedule_path, schedule)
        if (stored_schedule := files.read_text(spark, schedule_path)) != schedule:
            raise ValueError(
                f"the stored runs began on {stored_schedule}, not on {schedule}"
            )
        for run_no, (start, end) in enumerate(
            pairwise([None, *run_starts, None]), start=1
        ):
            self.run(raw_lines.filter(_created_between(start, end)), run_no)

    def run(self, raw_lines: DataFrame, run_no: int) -> None:
        """Label a run's raw lines and update the learned mappings. Idempotent and safe to retry."""
        tables = [self.labels, self.aliases, self.products, self.sightings]
        if all(table.has_applied(run_no) for table in tables):
            return
        spark = self.sources.spark
        lines, texts = run_concurrently(
            spark,
            as_table,
            [self._staged(raw_lines), brand_names.count_lines_by_brand(raw_lines)],
        )
        aliases = self.aliases.before(run_no).read()
        products = self.products.before(run_no).read()
        product_stats = self._tallies(lines, products, run_no)
        labels = self._labelled(lines, self._brands(texts, aliases), products)
        upserts = {
            self.labels: labels.select(
                "transaction_id", F.lit(run_no).alias("run_no"), *LABEL_COLUMNS
            ),
            self.aliases: self._learned_aliases(texts, aliases),
            self.products: _get_confirmed_categories(product_stats),
            self.sightings: product_stats,
        }
        run_concurrently(
            spark, lambda table: table.merge(upserts[table], run_no), tables
        )

    def _staged(self, raw_lines: DataFrame) -> DataFrame:
        input_brand = F.col("normalized_brand").alias("input_brand")
        staged = staging.stage_transactions(
            raw_lines, self.sources["raw_receipts"], input_brand
        )
        return staged.select(*LINE_COLUMNS)

    def _resolved_by_hand(self, texts: DataFrame, aliases: DataFrame) -> DataFrame:
        lookups = aliases.filter(~_is_learned_alias()), self.sources.lookup(
            "brand_ignore"
        )
        return brand_matching.resolve_by_spelling(
            texts, self.sources["brand_master"], *lookups
        )

    def _overruled_aliases(self) -> DataFrame:
        aliases = as_table(self.aliases.read())
        learned = aliases.filter(_is_learned_alias())
        texts = learned.select(F.struct("*"), "alias_string").toDF(
            "learned", "input_brand"
        )
        is_match = F.col("master_brand").eqNullSafe(F.col("learned.master_brand"))
        overridden = self._resolved_by_hand(texts, aliases).filter(
            F.isnotnull("resolved_by") & ~is_match
        )
        orphaned = learned.join(
            self.sources["brand_master"], "master_brand", "left_anti"
        )
        return overridden.select("learned.*").unionByName(orphaned).distinct()

    def _brands(self, texts: DataFrame, aliases: DataFrame) -> DataFrame:
        """Resolve each text's master brand from manual lookups, falling back to learned aliases."""
        resolved = self._resolved_by_hand(texts, aliases)
        alias_key = lower_and_strip("alias_string").alias("folded")
        grouped_aliases = aliases.filter(_is_learned_alias()).groupBy(alias_key)
        learned = grouped_aliases.agg(F.min("master_brand").alias("learned_brand"))
        fallback = F.when(F.isnull("learned_brand"), "unresolved").otherwise("learned")
        return resolved.join(
            learned, lower_and_strip("input_brand") == F.col("folded"), "left"
        ).select(
            "input_brand",
            F.when(F.isnull("resolved_by"), F.col("learned_brand"))
            .otherwise(F.col("master_brand"))
            .alias("master_brand"),
            F.coalesce("resolved_by", fallback).alias("resolved_by"),
        )

    def _labelled(
        self, lines: DataFrame, brands: DataFrame, products: DataFrame
    ) -> DataFrame:
        categorised = categories.apply_overrides(
            lines,
            products,
            self.master.panel.dim_category,
            entry_source=F.col("origin"),
        )
        labelled = categorised.join(as_table(brands), "input_brand", "left")
        return labelled.select("transaction_id", *LABEL_COLUMNS)

    def _learned_aliases(self, texts: DataFrame, aliases: DataFrame) -> DataFrame:
        """Build alias upserts from this run's confident matches, with cumulative line counts."""
        lookups = self.sources["brand_master"], self.sources.lookup("brand_ignore")
        unknown_brands = as_table(brand_names.unknown(texts, *lookups))
        vectors = self.sources["brand_vectors"]
        matches = brand_matching.best_matches(
            unknown_brands, vectors, self.master.index
        )
        existing_aliases = aliases.withColumnRenamed("line_count", "earlier_lines")
        return (
            brand_matching.proposed_aliases(unknown_brands, matches)
            .join(existing_aliases, ALIAS_KEY, "left")
            .select(
                *ALIAS_KEY,
                F.coalesce("origin", F.lit("auto")).alias("origin"),
                (F.col("line_count") + or_zero("earlier_lines")).alias("line_count"),
            )
        )

    def _tallies(self, lines: DataFrame, products: DataFrame, run_no: int) -> DataFrame:
        """Return cumulative counts and min/max categories for this run's unconfirmed products."""

        def aggregate_by_product(df: DataFrame) -> DataFrame:
            return df.groupBy(PRODUCT_KEY).agg(
                F.sum("sightings").alias("sightings"),
                F.min("first_category").alias("first_category"),
                F.max("last_category").alias("last_category"),
            )

        observations = lines.filter(
            is_non_empty(PRODUCT_KEY) & is_non_empty("granular_category")
        ).select(
            PRODUCT_KEY,
            F.lit(1).alias("sightings"),
            F.col("granular_category").alias("first_category"),
            F.col("granular_category").alias("last_category"),
        )
        run_stats = as_table(
            aggregate_by_product(observations).join(products, PRODUCT_KEY, "left_anti")
        )
        return aggregate_by_product(
            run_stats.union(self.sightings.before(run_no).lookup(run_stats))
        )


def _is_learned_alias() -> Column:
    return F.col("origin") == "auto"


def _get_confirmed_categories(product_stats: DataFrame) -> DataFrame:
    is_consistent = F.col("first_category") == F.col("last_category")
    is_confirmed = is_consistent & (
        F.col("sightings") >= categories.MIN_OBSERVATIONS_TO_CONFIRM
    )
    confirmed = product_stats.filter(is_confirmed).select(
        PRODUCT_KEY, "first_category", F.lit("auto")
    )
    return confirmed.toDF(*categories.LOOKUP_COLUMNS).withColumn(
        "origin", F.lit("learned")
    )


def _created_between(start: date | None, end: date | None) -> Column:
    created_at = F.col("created_at")
    before_end = (
        F.lit(True) if end is None else created_at < F.lit(end).cast("timestamp_ntz")
    )
    if start is None:
        return created_at.isNull() | before_end
    return (created_at >= F.lit(start).cast("timestamp_ntz")) & before_end
