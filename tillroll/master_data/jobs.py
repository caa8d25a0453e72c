"""Jobs that maintain brand, product and store master data from the tables in `source`.

Output tables and CSV files for manual review are written to `target`.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF
from tillroll.functions.dates import month_range_bounds, trailing_months
from tillroll.master_data import (
    backfill,
    brand_encoding,
    brand_index,
    brand_matching,
    brand_names,
    brand_reranking,
    brand_review,
    categories,
    product_linking,
    product_names,
    stores,
)
from tillroll.master_data.learning_loop import LearningLoop
from tillroll.master_data.resolution import KNOWN_ALIASES, PRODUCT_LOOKUP, MasterData
from tillroll.models.panel import Panel
from tillroll.sources.tables import Sources
from tillroll.storage.csv_files import write_csv
from tillroll.storage.scratch import checkpoint
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOOP_FOLDER = "master_data_loop"


def brand_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Rank raw brand texts by line count, with buyer counts, to prioritise curation."""
    return brand_names.rank_by_line_count(Sources(spark, source)["raw_transactions"])


def build_brand_lookup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a seed CSV for the brand master, listing all brands and flagging private labels."""
    panel = Panel.open(spark, source)
    lookup = checkpoint(
        brand_names.build_initial_lookup(
            panel.sources["raw_transactions"],
            panel.feed_products,
            panel.sources["brand_master"],
        )
    )
    write_csv(
        lookup.orderBy("brand_name"),
        Warehouse(spark, target).path("proposed_brands.csv"),
    )
    return lookup


def unmatched_brands(spark: SparkSession, source: str) -> DataFrame:
    """Return brand texts in neither the brand master nor the ignore list, with line counts."""
    return MasterData.open(spark, source).unknown_brands


def encode_brand_names(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_encoder: Callable[
        [], brand_encoding.Encoder
    ] = brand_encoding.spelling_encoder,
) -> DataFrame:
    """Write a unit-length embedding for each lowercased master brand, alias and receipt brand."""
    sources = Sources(spark, source)
    texts = brand_encoding.texts_to_encode(
        sources["raw_transactions"], sources["brand_master"], sources["brand_aliases"]
    )
    vectors = brand_encoding.encode(texts, load_encoder)
    return Warehouse(spark, target).replace("brand_text_vectors", vectors)


def build_brand_index(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync the stored index with the master brands and aliases, and return it.

    Only inserts, updates and deletes are written. Invalid entries are quarantined with a reason.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    brand_tables = sources["brand_master"], sources["brand_aliases"]
    warehouse.replace(
        "rejected_index_entries", brand_index.rejected_entries(*brand_tables)
    )
    table = warehouse.keyed("brand_index", brand_index.ENTRY_KEY)
    table.synchronise(brand_index.entries(*brand_tables))
    return table.read()


def publish_brand_matches(
    matches: DataFrame, warehouse: Warehouse, prefix: str = ""
) -> DataFrame:
    """Store the confident matches, write the others to the review CSV, and return them all."""
    matches = checkpoint(matches)
    warehouse.replace(
        f"{prefix}confident_brand_matches", matches.filter("is_confident")
    )
    low_confidence = matches.filter(~F.col("is_confident")).orderBy(
        F.desc("similarity"), "input_brand"
    )
    write_csv(low_confidence, warehouse.path(f"{prefix}brands_for_review.csv"))
    counts = matches.agg(
        F.count_if("is_confident"), F.count_if(~F.col("is_confident"))
    ).first()
    logger.info("%d brand texts matched, %d left for review", *counts)
    return matches


def match_new_brands(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    learned: str | None = None,
) -> DataFrame:
    """Match unknown texts to the nearest master brand; queue low-confidence matches for review.

    Set `learned` to a target of `apply_brand_review` to exclude texts that were already reviewed.
    """
    matches = MasterData.open(spark, source, learned).brand_matches
    return publish_brand_matches(matches, Warehouse(spark, target))


def match_brands_with_encoder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_encoder: Callable[
        [], brand_encoding.Encoder
    ] = brand_encoding.spelling_encoder,
    threshold: float = brand_matching.CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Like `match_new_brands`, but encode all texts here instead of using stored vectors.

    Use this for master data kept as CSV, for texts the external model has not encoded, or to try
    another model. Outputs are prefixed with `encoder_` to avoid overwriting those of
    `match_new_brands`.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    vectors = encode_brand_names(spark, source, warehouse.folder, load_encoder)
    texts = (
        brand_names.brand_texts(sources["raw_transactions"])
        .distinct()
        .toDF("brand_text")
    )
    tables_to_encode = {
        "brand_master": (sources["brand_master"], "master_brand"),
        "brand_aliases": (sources["brand_aliases"], "alias_string"),
        "brand_vectors": (texts, "brand_text"),
    }
    encoded_tables = {
        table_name: brand_encoding.with_vectors(df, text_col, vectors)
        for table_name, (df, text_col) in tables_to_encode.items()
    }
    master = MasterData(Panel(sources.replacing(encoded_tables)))
    matches = brand_matching.best_matches(
        master.unknown_brands, encoded_tables["brand_vectors"], master.index, threshold
    )
    return publish_brand_matches(matches, warehouse, prefix="encoder_")


def brand_match_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return the three nearest index entries per unknown brand text as candidates for review."""
    master = MasterData.open(spark, source)
    vectors = master.sources["brand_vectors"]
    return brand_matching.candidates(master.unknown_brands, vectors, master.index)


def rerank_brand_candidates(
    spark: SparkSession, source: str, brands: int = 20
) -> DataFrame:
    """Rerank the top `brands` candidates per unknown text by spelling, category and ownership."""
    master = MasterData.open(spark, source)
    sources = master.sources
    candidates = brand_matching.nearest_brands(
        master.unknown_brands, sources["brand_vectors"], master.index, brands
    )
    return brand_reranking.rerank(
        candidates,
        sources["raw_transactions"],
        sources["brand_master"],
        sources.lookup("brand_categories"),
        sources["store_lookup"],
    )


def approx_brand_matches(spark: SparkSession, source: str) -> DataFrame:
    """Match unknown brand texts by hashing, for an index too large for brute-force search."""
    master = MasterData.open(spark, source)
    vectors = master.sources["brand_vectors"]
    return brand_matching.approximate_matches(
        master.unknown_brands, vectors, master.index
    )


def resolve_brands(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    learned: str | None = None,
) -> DataFrame:
    """Write the master brand for each receipt brand text, with the rule that resolved it.

    Set `learned` to a target of `merge_confident_aliases` or `apply_brand_review` to include the
    mappings added by that job.
    """
    mapping = MasterData.open(spark, source, learned).resolved_brands
    return Warehouse(spark, target).replace("resolved_brands", mapping)


def merge_confident_aliases(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert confident matches into the alias table and return it, preserving manual aliases."""
    master = MasterData.open(spark, source)
    table = Warehouse(spark, target).keyed(KNOWN_ALIASES, brand_matching.ALIAS_KEY)
    table.insert_missing(brand_matching.manual_aliases(master.sources["brand_aliases"]))
    proposals = brand_matching.proposed_aliases(
        master.unknown_brands, master.brand_matches
    )
    table.merge(brand_matching.build_alias_upserts(proposals, table.read()))
    return table.read()


def apply_brand_review(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    decisions: DataFrame | str | None = None,
) -> DataFrame:
    """Apply reviewers' decisions to the stored brand tables, and resolve all brand texts again.

    `decisions` is a DataFrame or a path to CSV files, with `input_brand`, `decision` ('alias',
    'new_brand' or 'ignore') and, for an alias, `master_brand`. Returns every receipt brand text
    with its decision and its brand before and after the review.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    if not isinstance(decisions, DataFrame):
        decisions = brand_review.read_decisions(spark, decisions)
    review = brand_review.apply_decisions(decisions, sources, warehouse)
    before = MasterData(Panel(review.before))
    after = MasterData(Panel(review.after))
    before.brand_texts = after.brand_texts = checkpoint(after.brand_texts)
    after.index = review.index
    resolved = warehouse.replace("resolved_brands", after.resolved_brands)
    return brand_review.summarise_review_changes(
        review, before.resolved_brands, resolved
    )


def _catch_up_loop(
    spark: SparkSession,
    source: str,
    target: str | None,
    as_of: date,
    run_starts: Sequence[date],
    overrule: bool = False,
) -> LearningLoop:
    run_starts = run_starts or [
        month_range_bounds(trailing_months(as_of, months))[0] for months in (2, 1)
    ]
    master = MasterData.open(spark, source)
    folder = Warehouse(spark, target).path(LOOP_FOLDER)
    loop = LearningLoop(master, Warehouse(spark, folder))
    loop.adopt_hand_kept()
    if overrule:
        loop.overrule_learned()
    loop.catch_up(master.sources["raw_transactions"], run_starts)
    return loop


def apply_learned_master_data(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_starts: Sequence[date] = (),
    overrule: bool = False,
) -> DataFrame:
    """Label lines in incremental runs, using the aliases and categories learned in earlier runs.

    Lines are split into runs by creation date at each of `run_starts`, by default the first days
    of the last two months. State is stored under `master_data_loop`, so an interrupted job can
    resume. Returns every staged line's brand and categories with their provenance. With
    `overrule`, the manual lookups first override any conflicting learned entries.
    """
    return _catch_up_loop(
        spark, source, target, as_of, run_starts, overrule
    ).labels.read()


def disputed_learned_categories(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_starts: Sequence[date] = (),
) -> DataFrame:
    """Report learned product categories that conflict with later lines, for manual review.

    Three early extraction errors are enough to learn a wrong category. Use the same `target` and
    runs as for `apply_learned_master_data`. Pending runs are completed first.
    """
    loop = _catch_up_loop(spark, source, target, as_of, run_starts)
    disputes = loop.disputes(loop.master.panel.stg_transactions)
    stored = loop.warehouse.replace("disputed_categories", disputes)
    review_queue = stored.orderBy(
        F.desc("is_outvoted"), F.desc("rival_lines"), "normalized_name"
    )
    write_csv(review_queue, loop.warehouse.path("categories_for_review.csv"))
    return stored


def _store_corrections(loop: LearningLoop) -> DataFrame:
    recomputed_labels = loop.labels_in_hindsight(loop.sources["raw_transactions"])
    corrections = backfill.find_corrections(loop.labels.read(), recomputed_labels)
    return loop.warehouse.replace("label_corrections", corrections)


def backfill_learned_labels(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_starts: Sequence[date] = (),
    overrule: bool = False,
) -> DataFrame:
    """Write a correction for each historical line whose labels differ under the current mappings.

    Use the same `target` and options as for `apply_learned_master_data`. Pending runs are completed
    first. Stored labels are left unchanged; `label_corrections` is fully overwritten.
    """
    return _store_corrections(
        _catch_up_loop(spark, source, target, as_of, run_starts, overrule)
    )


def backfill_spend_shifts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_starts: Sequence[date] = (),
) -> DataFrame:
    """Run `backfill_learned_labels` and sum the spend reassigned between brands or categories.

    This distinguishes real trends from artefacts of the loop learning an alias late.
    """
    loop = _catch_up_loop(spark, source, target, as_of, run_starts)
    spend_shifts = backfill.compute_spend_shifts(
        _store_corrections(loop), loop.master.panel.purchases
    )
    return loop.warehouse.replace("spend_shifts", spend_shifts)


def dim_brand_category(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Write the brand-category dimension, built from the manual lookup and the receipts."""
    panel = Panel.open(spark, source, built=built)
    pairs = categories.brand_category_dimension(
        panel.fact_transactions,
        panel.sources.lookup("brand_categories"),
        panel.sources["brand_master"],
        panel.dim_category,
    )
    return Warehouse(spark, target).replace("dim_brand_category", pairs)


def category_auto_confirm(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Confirm products observed at least three times, always in the same category.

    They are inserted into the stored product lookup without overwriting existing entries. Returns
    the status of every product relative to the manual lookup file.
    """
    statuses = checkpoint(MasterData.open(spark, source).product_statuses)
    lookup = Warehouse(spark, target).keyed(PRODUCT_LOOKUP, ["normalized_name"])
    lookup.insert_missing(categories.build_updated_lookup(statuses))
    return statuses


def category_conflicts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a review CSV of products with conflicting categories, largest conflicts first."""
    master = MasterData.open(spark, source)
    conflicts = checkpoint(
        categories.find_conflicts(
            master.panel.stg_transactions, master.decided_products
        )
    )
    write_csv(
        conflicts.orderBy(F.desc("count_2"), "normalized_name"),
        Warehouse(spark, target).path("category_conflicts.csv"),
    )
    return conflicts


def category_override(
    spark: SparkSession, source: str, learned: str | None = None
) -> DataFrame:
    """Return each staged line's category after applying confirmed product category overrides.

    Set `learned` to a target of `category_auto_confirm` to include its confirmations.
    """
    master = MasterData.open(spark, source, learned)
    master.panel.share_staged_lines(
        "transaction_id",
        "receipt_id",
        "normalized_name",
        "granular_category",
        "parent_category",
    )
    return master.with_confirmed_categories(master.panel.stg_transactions).select(
        "transaction_id",
        "normalized_name",
        "extracted_category",
        "granular_category",
        "parent_category",
        "category_source",
        "is_changed",
    )


def near_duplicate_product_names(spark: SparkSession, source: str) -> DataFrame:
    """Return all pairs of near-duplicate product names as candidates for merging."""
    names = product_names.count_names(Panel.open(spark, source).stg_transactions)
    return product_names.find_near_duplicates(names)


def product_name_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Map each product name to the canonical name of its near-duplicate cluster."""
    names = product_names.count_names(Panel.open(spark, source).stg_transactions)
    return product_names.cluster_names(names)


def link_products_to_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension: each receipt product with its barcode and nutrition grades."""
    panel = Panel.open(spark, source)
    brand_tables = panel.sources["brand_master"], panel.sources["brand_aliases"]
    linked = product_linking.link(
        product_linking.receipt_products(panel.stg_transactions, *brand_tables),
        product_linking.catalogue_products(panel.feed_products, *brand_tables),
    )
    return Warehouse(spark, target).replace("dim_product", linked)


def build_store_lookup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a CSV of all store names on receipts, flagging unknown ones for classification."""
    sources = Sources(spark, source)
    lookup = checkpoint(
        stores.starting_lookup(sources["raw_receipts"], sources["store_lookup"])
    )
    write_csv(
        lookup.orderBy("store_name"),
        Warehouse(spark, target).path("proposed_stores.csv"),
    )
    return lookup


def publish_branch_locations(master: MasterData, warehouse: Warehouse) -> DataFrame:
    """Overwrite the branch locations table unless the result is empty, and return the new rows."""
    locations = checkpoint(master.branch_locations)
    counts = locations.agg(F.count_if(F.col("match_score") > 0), F.count("*")).first()
    logger.info("located %d of %d store branches", *counts)
    return warehouse.replace_unless_empty("store_locations_enriched", locations)


def enrich_store_locations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fuzzy-match each store and branch text on receipts to a map location and write the result."""
    return publish_branch_locations(
        MasterData.open(spark, source), Warehouse(spark, target)
    )


def fill_location_provinces(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's province, imputing missing values from its nearest neighbour."""
    return stores.fill_provinces(Panel.open(spark, source).stg_store_locations)
