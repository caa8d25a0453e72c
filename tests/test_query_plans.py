"""Tests for the physical plan properties that the jobs need to scale to large data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import LARGE_DATA_CONF, settings
from tillroll.analytics import pricing
from tillroll.catalog import JOBS
from tillroll.models import facts, staging
from tillroll.models.panel import STORED_MODELS, VIEWS, Panel
from tillroll.operators.joins import aggregate_for_skew_join
from tillroll.sources.tables import Sources
from tillroll.storage.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_models_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, sample, plan_of
):
    panel = Panel.open(spark, sample)
    dfs = {name: panel.model(name) for name in VIEWS + STORED_MODELS}
    for name in (
        "brand_statistics",
        "brand_share_trend",
        "near_duplicate_product_names",
    ):
        dfs[name] = JOBS[name](spark, sample)
    for name, df in dfs.items():
        assert not re.findall(
            "Cartesian|NestedLoop|SinglePartition|Python", plan_of(df)
        ), name


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(Panel.open(spark, sample).reference_prices)
    assert "GreaterThanOrEqual(date,2025-12-31)" in plan
    assert "GreaterThan(unit_price,0.0)" in plan
    assert "item_name" not in plan


def test_month_filter_prunes_stored_fact_partitions(spark, sample, target, plan_of):
    panel = Panel.open(spark, sample)
    panel.store("fact_transactions", Warehouse(spark, target))
    plan = plan_of(panel.purchase_frequency.where("year_month = '2026-01'"))
    assert re.search(r"PartitionFilters: .*\(year_month = 2026-01\)", plan)
    assert "raw_transactions" not in plan


def test_date_bounded_jobs_prune_stored_fact_partitions(spark, sample, target, plan_of):
    panel = Panel.open(spark, sample)
    panel.store("fact_transactions", Warehouse(spark, target))
    job_names = ["promo_detection", "approx_reference_prices"]
    job_names += ["rolling_reference_prices", "rolling_brand_penetration"]
    dfs = [JOBS[name](spark, sample, built=target) for name in job_names]
    dfs += [
        panel.reference_prices,
        pricing.promo_intelligence(panel.purchases, panel.as_of),
    ]
    for plan in map(plan_of, dfs):
        partition_filters = re.findall(r"PartitionFilters: .*year_month >= 202", plan)
        assert len(partition_filters) == plan.count("ReadSchema") > 0


def test_mart_distinct_counts_do_not_expand_unaggregated_lines(spark, sample, plan_of):
    panel = Panel.open(spark, sample)
    assert "Expand" not in plan_of(panel.mart_category_performance)
    assert "Expand" not in plan_of(panel.mart_daily_category_store)
    plan_tree = plan_of(panel.mart_panel_summary).partition("\n\n")[0]
    for subtree in plan_tree.split("Expand")[1:]:
        assert subtree.index("HashAggregate") < subtree.index("Scan parquet")


def test_build_joins_lines_to_receipts_only_once(spark, sample):
    panel = Panel.open(spark, sample).share_staged_lines()
    for name in ("stg_transactions", "fact_transactions", "dim_user", "dim_brand"):
        assert not any(
            "/raw_transactions" in file for file in panel.model(name).inputFiles()
        )


def test_only_date_dimension_is_broadcast_unconditionally(spark, sample, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(Panel.open(spark, sample).transactions_enriched)
    assert re.findall(r"BroadcastHashJoin\nLeft keys \[1\]: \[(\w+)\]", plan) == [
        "date_key"
    ]


def test_skewed_user_id_is_spread_across_partitions(spark, data_dir):
    sources = Sources(spark, str(data_dir / "sf0.1"))
    hot_user_id = sources["raw_users"].first().id
    skewed_user_id = F.when(F.pmod(F.hash("id"), 3) == 0, hot_user_id).otherwise(
        F.col("user_id")
    )
    lines = sources["raw_transactions"].withColumn("user_id", skewed_user_id)
    with settings(spark, LARGE_DATA_CONF):
        staged_df = staging.stage_transactions(lines, sources["raw_receipts"])
        fact_df = facts.build_fact_transactions(staged_df, sources["raw_users"])
        partition_ids = (
            fact_df.select("transaction_id", F.spark_partition_id().alias("task"))
            .toPandas()
            .task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.1


def test_skewed_join_with_aggregate_is_split_without_forced_optimization(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(200_000).select(
        key, F.md5(F.col("id").cast("string")).alias("payload")
    )
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        joined_df = skewed_df.join(
            aggregate_for_skew_join(skewed_df, "key", F.count("*")), "key"
        )
        partition_ids = (
            joined_df.select("*", F.spark_partition_id().alias("task")).toPandas().task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.1
