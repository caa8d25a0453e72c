"""Dependency graph of the warehouse models and their source tables."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_AS_OF
from tillroll.models import dimensions, facts, intermediate, marts, staging
from tillroll.sources import product_feed, store_map
from tillroll.sources.tables import Sources
from tillroll.storage.scratch import as_table
from tillroll.storage.warehouse import Warehouse

FACT = "fact_transactions"
# Models that penetration reporting jobs read from a completed build.
FACT_AND_PANEL_SIZE = (FACT, "monthly_panel_size")

LAYERS = {
    "staging": [
        "stg_transactions",
        "stg_receipts",
        "stg_users",
        "stg_feed_brands",
        "stg_store_locations",
    ],
    "dimensions": ["dim_time", "dim_store", "dim_brand", "dim_category", "dim_user"],
    "facts": [FACT],
    "intermediate": [
        "transactions_enriched",
        "monthly_panel_size",
        "purchase_frequency",
        "reference_prices",
    ],
    "marts": [
        "mart_category_performance",
        "mart_daily_category_store",
        "mart_panel_summary",
    ],
}
# Builds do not materialize these models: they are cheap to compute and as large as their inputs.
VIEWS = [*LAYERS["staging"], "transactions_enriched"]
STORED_MODELS = [
    name for names in LAYERS.values() for name in names if name not in VIEWS
]


class Panel:
    """Expose each warehouse model as a DataFrame attribute.

    A model is computed from the source tables until `store` materializes it. Downstream models
    first accessed after that read the stored table.
    """

    def __init__(self, sources: Sources, as_of: date = DEFAULT_AS_OF):
        self.sources = sources
        self.as_of = as_of
        self._fact_is_saved = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: str,
        as_of: date = DEFAULT_AS_OF,
        built: str | None = None,
        stored: Iterable[str] = (FACT,),
    ) -> "Panel":
        """Create a panel from the input tables in `source`.

        If `built` points to the output of a completed build, the `stored` models are read from it
        instead of being recomputed. For the fact table, this avoids the two large joins.
        """
        panel = cls(Sources(spark, source), as_of)
        for name in stored if built else ():
            panel._read(name, Warehouse(spark, built))
        return panel

    def model(self, name: str) -> DataFrame:
        """Return a model or raw input table by name."""
        return self.sources[name] if name.startswith("raw_") else getattr(self, name)

    def store(self, name: str, warehouse: Warehouse) -> DataFrame:
        """Overwrite and return a model's stored table. The fact table is partitioned by month."""
        if name == FACT:
            self._use_fact(
                warehouse.replace(FACT, self.purchases, partition_by="year_month")
            )
        else:
            setattr(self, name, warehouse.replace(name, self.model(name)))
        return self.model(name)

    def share_fact(self, *columns: str) -> "Panel":
        """Materialize only the given fact columns, for jobs that read the fact table repeatedly.

        Does nothing if the fact table is already materialized.
        """
        if not self._fact_is_saved:
            self._use_fact(as_table(self.purchases.select(*columns)))
        return self

    def share_staged_lines(self, *columns: str) -> "Panel":
        """Materialize the staged line items so that the join to receipts runs only once.

        Keeps the given columns, or all columns if none are given.
        """
        self.stg_transactions = as_table(
            self.stg_transactions.select(*(columns or ["*"]))
        )
        return self

    def _read(self, name: str, warehouse: Warehouse) -> None:
        if name == FACT:
            self._use_fact(warehouse.read(FACT, self.purchases.schema))
        else:
            setattr(self, name, warehouse.read(name))

    def _use_fact(self, fact_df: DataFrame) -> None:
        self.purchases = fact_df
        self.fact_transactions = fact_df.drop("year_month")
        self._fact_is_saved = True

    @cached_property
    def feed_products(self) -> DataFrame:
        return product_feed.products(
            product_feed.parse_pages(self.sources["product_pages"])
        )

    @cached_property
    def map_locations(self) -> DataFrame:
        return store_map.parse_locations(self.sources["map_responses"])

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stage_transactions(
            self.sources["raw_transactions"], self.sources["raw_receipts"]
        )

    @cached_property
    def stg_receipts(self) -> DataFrame:
        return staging.receipts(self.sources["raw_receipts"])

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stage_users(
            self.sources["raw_users"], self.sources["raw_user_profiles"]
        )

    @cached_property
    def stg_feed_brands(self) -> DataFrame:
        return staging.stage_feed_brands(self.feed_products)

    @cached_property
    def stg_store_locations(self) -> DataFrame:
        return staging.stage_store_locations(self.map_locations)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.build_dim_time(self.sources.lookup("holidays"))

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.store(self.sources["store_lookup"], self.stg_store_locations)

    @cached_property
    def dim_brand(self) -> DataFrame:
        return dimensions.build_dim_brand(
            self.sources["brand_master"], self.stg_transactions, self.feed_products
        )

    @cached_property
    def dim_category(self) -> DataFrame:
        return dimensions.build_dim_category(self.sources["category_hierarchy"])

    @cached_property
    def dim_user(self) -> DataFrame:
        return dimensions.build_dim_user(
            self.stg_users, self.stg_transactions, self.as_of
        )

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.build_fact_transactions(
            self.stg_transactions, self.sources["raw_users"]
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """The fact table with its reporting month, used as the base for all monthly metrics."""
        return facts.with_month(self.fact_transactions)

    @cached_property
    def transactions_enriched(self) -> DataFrame:
        return facts.enrich_transactions(
            self.fact_transactions,
            self.dim_time,
            self.sources["store_lookup"],
            self.sources["brand_master"],
            self.dim_category,
        )

    @cached_property
    def monthly_panel_size(self) -> DataFrame:
        return intermediate.monthly_panel_size(self.purchases)

    @cached_property
    def purchase_frequency(self) -> DataFrame:
        return intermediate.purchase_frequency(self.purchases)

    @cached_property
    def recent_prices(self) -> DataFrame:
        """The fact rows used to compute reference prices for the `as_of` date."""
        return intermediate.recent_price_observations(self.purchases, self.as_of)

    @cached_property
    def reference_prices(self) -> DataFrame:
        return intermediate.reference_prices(self.recent_prices)

    @cached_property
    def mart_category_performance(self) -> DataFrame:
        return marts.category_performance(
            self.purchases,
            self.monthly_panel_size,
            self.sources["store_lookup"],
            self.sources["brand_master"],
            self.dim_category,
        )

    @cached_property
    def mart_daily_category_store(self) -> DataFrame:
        return marts.daily_category_store(
            self.fact_transactions,
            self.dim_time,
            self.sources["store_lookup"],
            self.dim_category,
        )

    @cached_property
    def mart_panel_summary(self) -> DataFrame:
        return marts.panel_summary(self.purchases, self.sources["store_lookup"])
