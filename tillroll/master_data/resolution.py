"""Derive a panel's master data mappings from its source tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.master_data import (
    brand_index,
    brand_matching,
    brand_names,
    categories,
    stores,
)
from tillroll.master_data.brand_review import (
    review_editions,
    filter_unreviewed,
    with_reviews,
)
from tillroll.models import facts, staging
from tillroll.models.panel import Panel
from tillroll.storage.scratch import checkpoint
from tillroll.storage.warehouse import Warehouse

KNOWN_ALIASES = "known_aliases"
PRODUCT_LOOKUP = "product_category_lookup"


class MasterData:
    """Brand, category and branch mappings as DataFrame attributes.

    Assign a stored table to an attribute to use it in downstream mappings. `learned` is a target
    whose stored aliases, product categories and brand reviews supply entries missing from the
    manual lookups.
    """

    def __init__(self, panel: Panel, learned: str | None = None):
        self.panel = panel
        self.sources = panel.sources
        self.learned = learned
        if learned:
            reviews = review_editions(Warehouse(self.sources.spark, learned)).current()
            self.sources = with_reviews(self.sources, reviews)

    @classmethod
    def open(
        cls, spark: SparkSession, source: str, learned: str | None = None
    ) -> "MasterData":
        """Create the master data from the input tables in `source`."""
        return cls(Panel.open(spark, source), learned)

    def _with_learned(
        self, manual: DataFrame, table_name: str, keys: list[str], join_key: str
    ) -> DataFrame:
        """Union the manual rows with stored rows that have no manual entry for their `join_key`."""
        table = self.learned and Warehouse(self.sources.spark, self.learned).keyed(
            table_name, keys
        )
        if not table or not table.exists():
            return manual
        learned = table.read().join(manual, join_key, "left_anti")
        return manual.union(learned.select(*manual.columns))

    @cached_property
    def index(self) -> DataFrame:
        entries = brand_index.entries(
            self.sources["brand_master"], self.sources["brand_aliases"]
        )
        return checkpoint(entries)

    @cached_property
    def brand_texts(self) -> DataFrame:
        return brand_names.count_lines_by_brand(self.sources["raw_transactions"])

    @cached_property
    def unknown_brands(self) -> DataFrame:
        unknown = brand_names.unknown(
            self.brand_texts,
            self.sources["brand_master"],
            self.sources.lookup("brand_ignore"),
        )
        return checkpoint(filter_unreviewed(unknown, self.sources["brand_aliases"]))

    @cached_property
    def brand_matches(self) -> DataFrame:
        return brand_matching.best_matches(
            self.unknown_brands, self.sources["brand_vectors"], self.index
        )

    @cached_property
    def resolved_brands(self) -> DataFrame:
        alias_key = brand_matching.ALIAS_KEY
        aliases = self.sources["brand_aliases"].select(*alias_key)
        spelling_matches = brand_matching.resolve_by_spelling(
            self.brand_texts,
            self.sources["brand_master"],
            self._with_learned(aliases, KNOWN_ALIASES, alias_key, "alias_string"),
            self.sources.lookup("brand_ignore"),
        )
        return brand_matching.resolve_by_vector(
            checkpoint(spelling_matches), self.sources["brand_vectors"], self.index
        )

    @cached_property
    def decided_products(self) -> DataFrame:
        manual = categories.decided_products(self.sources.lookup("product_categories"))
        return self._with_learned(
            manual, PRODUCT_LOOKUP, ["normalized_name"], "normalized_name"
        )

    @cached_property
    def product_statuses(self) -> DataFrame:
        return categories.product_status(
            self.panel.stg_transactions, self.decided_products
        )

    @cached_property
    def branch_locations(self) -> DataFrame:
        return stores.locate_branches(
            self.sources["raw_receipts"], self.panel.map_locations
        )

    @cached_property
    def canonical_purchases(self) -> DataFrame:
        """The panel's purchases with master brands and confirmed categories."""
        staged = staging.stage_transactions(
            self.sources["raw_transactions"],
            self.sources["raw_receipts"],
            F.col("normalized_brand").alias("input_brand"),
        )
        lines = brand_matching.with_master_brands(staged, self.resolved_brands)
        lines = self.with_confirmed_categories(lines)
        return facts.with_month(
            facts.build_fact_transactions(lines, self.sources["raw_users"])
        )

    def with_confirmed_categories(self, lines: DataFrame) -> DataFrame:
        """Override each line's extracted category with its product's confirmed category."""
        lookup = categories.build_updated_lookup(self.product_statuses)
        return categories.apply_overrides(lines, lookup, self.panel.dim_category)
