"""Tests that jobs avoid unnecessary shuffles and writes of transaction lines. IDs are synthetic."""

import re
from collections import Counter, defaultdict
from hashlib import sha512
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_rows, settings
from tests.inputs import make_line, make_receipt, write_inputs
from tillroll.learning import line_categories
from tillroll.master_data.learning_loop import LearningLoop
from tillroll.master_data.resolution import MasterData
from tillroll.models import intermediate, marts
from tillroll.models.incremental import TABLE, IncrementalFact
from tillroll.models.panel import Panel
from tillroll.operators import sieve, voting
from tillroll.operators.joins import join_null_safe
from tillroll.quality import data_tests
from tillroll.quality import jobs as quality
from tillroll.sources.tables import Sources
from tillroll.sql_definitions import get_job_sql
from tillroll.storage import bucketed_table
from tillroll.storage.files import file_size
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming.jobs import stream_fact_upsert

LINES = 4_000
# Line IDs are 128 characters long, so a full shuffle of the lines writes at least this many bytes.
SINGLE_COPY_BYTES = LINES * 128
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write lines that reference 50 receipts, including one pending and one missing receipt."""
    lines = [
        make_line(
            id=sha512(b"%d" % n).hexdigest(),
            receipt_id=f"r{n % 50}",
            user_id=f"u{n % 10}",
        )
        for n in range(LINES)
    ]
    receipts = [
        make_receipt(id="r1", status="PENDING"),
        *(make_receipt(id=f"r{n}") for n in range(2, 50)),
    ]
    input_dir = tmp_path_factory.mktemp("inputs")
    return write_inputs(input_dir, raw_transactions=lines, raw_receipts=receipts)


@pytest.fixture
def shuffled(spark):
    """Return a callable that reports the size in bytes of shuffle files written during the test."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_size, list_shuffle_files() - existing_files))


@pytest.mark.parametrize("max_shared_votes", [0, 12, 1_000])
def test_top_categories_are_independent_of_broadcast_limit(
    spark, monkeypatch, max_shared_votes
):
    monkeypatch.setattr(voting, "TALLY_CELLS", 8)
    features = [(n, f"{base}:{n % base}") for n in range(40) for base in (1, 3, 7, 31)]
    votes = [
        (feature, category, 1 + i * j % 3)
        for i, feature in enumerate(sorted({feature for _, feature in features}))
        for j, category in enumerate("ébaZ"[: 1 + (i + 3) % 4])
    ]
    totals = defaultdict(Counter)
    for item, feature in features:
        totals[item].update(
            {category: vote for key, category, vote in votes if key == feature}
        )
    result_df = voting.select_top_categories(
        spark.createDataFrame([*features, (99, "unseen")], "item int, clue string"),
        spark.createDataFrame(votes, "clue string, category string, vote long"),
        "item",
        max_shared_votes,
    )
    assert collect_rows(result_df) == [
        (
            item,
            max(sorted(scores), key=scores.get),
            max(scores.values()),
            scores.total(),
        )
        for item, scores in totals.items()
    ]


def test_token_shared_by_all_categories_does_not_cause_join_fanout(spark, shuffled):
    lines_df = spark.range(2_000, numPartitions=2).selectExpr(
        "concat('fresh ', id) AS normalized_name",
        "'Moo' AS normalized_brand",
        "'' AS item_name",
        "string(id % 500) AS given_category",
    )
    predictions_df = line_categories.predict(lines_df, line_categories.train(lines_df))
    assert (
        predictions_df.filter(
            F.col("predicted_category") == F.col("given_category")
        ).count()
        == 2_000
    )
    assert shuffled() < 4_000_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_is_correct_despite_hash_collisions(spark, monkeypatch, how):
    monkeypatch.setattr(sieve, "SLOT_BITS", 7)
    large_df = spark.range(400).selectExpr("nullif(id % 200, 5) AS key", "id")
    small_df = spark.range(30).selectExpr(
        "int(nullif(id % 20, 7)) AS key", "id AS other"
    )
    expected = collect_rows(join_null_safe(large_df, small_df, ["key"], how))
    assert collect_rows(sieve.join_sparse(large_df, small_df, ["key"], how)) == expected


def test_merge_shuffles_batch_once_without_shuffling_stored_lines(
    spark, source, target, monkeypatch, shuffled
):
    sources = Sources(spark, source)
    fact = IncrementalFact(Warehouse(spark, target), sources)
    lines_df = sources["raw_transactions"]
    with settings(spark, NO_BROADCAST):
        fact.apply(lines_df, 1)
        assert shuffled() < 2 * SINGLE_COPY_BYTES
        monkeypatch.setattr(bucketed_table, "BUCKET_BYTES", 200_000)
        fact.apply(lines_df.filter("receipt_id = 'r7'"), 2)
        bytes_before_read = shuffled()
        assert collect_rows(fact.read().groupBy("last_batch").count()) == [
            (1, 3_760),
            (2, 80),
        ]
        assert shuffled() - bytes_before_read < SINGLE_COPY_BYTES / 2


def test_large_batch_is_written_directly_to_buckets(spark, source, target, monkeypatch):
    monkeypatch.setattr(bucketed_table, "BUCKET_BYTES", 200_000)
    fact_df = stream_fact_upsert(spark, source, target)
    assert_matches_sql(fact_df, source, get_job_sql("stream_fact_upsert"))
    data_files = list(Path(target, TABLE).glob("*/partition=2026*/*.parquet"))
    assert len({file.parent.name for file in data_files}) >= 4
    assert sum(pq.read_metadata(file).num_rows for file in data_files) == LINES


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_with_defaults_handles_missing_duplicate_null_and_non_default_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(sieve, "SMALL_LOOKUP_ROWS", 0)
    large_df = spark.range(400).selectExpr("id", "nullif(id % 200, 50) AS key")
    lookup_df = spark.range(190).selectExpr(
        "nullif(id % 180, 70) AS key",
        "CASE WHEN id != 90 THEN id % 40 != 3 END AS is_fine",
    )
    defaults = {} if how == "left_semi" else {"is_fine": F.lit(True)}
    expected = collect_rows(large_df.join(lookup_df, "key", how))
    assert (
        collect_rows(
            sieve.join_with_defaults(large_df, lookup_df, "key", how, **defaults)
        )
        == expected
    )


def test_receipt_and_panelist_joins_do_not_shuffle_lines(
    spark, source, monkeypatch, shuffled
):
    monkeypatch.setattr(sieve, "SMALL_LOOKUP_ROWS", 0)
    with settings(spark, NO_BROADCAST):
        fact_df = Panel.open(spark, source).fact_transactions
        assert_matches_sql(fact_df, source, get_job_sql("fact_transactions"))
    assert shuffled() < SINGLE_COPY_BYTES / 2


def test_exclusion_audit_shuffles_only_lines_with_missing_or_pending_receipts(
    spark, source, monkeypatch, shuffled
):
    monkeypatch.setattr(sieve, "SMALL_LOOKUP_ROWS", 0)
    with settings(spark, NO_BROADCAST):
        audit_df = quality.line_exclusion_audit(spark, source)
        assert_matches_sql(audit_df, source, get_job_sql("line_exclusion_audit"))
    assert shuffled() < SINGLE_COPY_BYTES / 2


def test_duplicate_keys_are_reported_without_shuffling_unique_rows(
    spark, source, shuffled
):
    lines_df = Sources(spark, source)["raw_transactions"]
    tables = {"lines": lines_df.union(lines_df.filter("receipt_id = 'r7'"))}
    failures_df = data_tests.get_failures_by_row(
        "lines", [data_tests.unique("lines", "id")], tables.get
    )
    assert (
        collect_rows(failures_df, "test", "receipt_id")
        == [("lines.id.unique", "r7")] * 160
    )
    assert shuffled() < SINGLE_COPY_BYTES / 2


def test_stored_lines_are_smaller_than_their_uncompressed_ids(spark, source, target):
    panel = Panel.open(spark, source).share_staged_lines()
    for df in panel.stg_transactions, panel.store(
        "fact_transactions", Warehouse(spark, target)
    ):
        assert (
            0
            < sum(file_size(spark, file) for file in df.inputFiles())
            < 0.7 * SINGLE_COPY_BYTES
        )


def test_daily_mart_does_not_shuffle_lines_by_category(spark, source, shuffled):
    panel = Panel.open(spark, source)
    fact_df = spark.range(200_000, numPartitions=2).selectExpr(
        "DATE '2026-03-10' AS date_key",
        *[f"'any' AS {name}" for name in ("store_name", "user_key", "receipt_id")],
        *[
            f"string(id % 3) AS {name}"
            for name in ("granular_category", "parent_category")
        ],
        *[
            f"sqrt(id) AS {name}"
            for name in ("item_price", "unit_price", "health_score")
        ],
        "1 AS quantity",
        "false AS is_premium",
    )
    lookups = panel.dim_time, panel.sources["store_lookup"], panel.dim_category
    with settings(spark, SMALL_BROADCASTS):
        mart_df = marts.daily_category_store(fact_df, *lookups)
        assert sum(row.total_transactions for row in mart_df.collect()) == 200_000
    assert shuffled() < 200_000


def test_trip_counts_repartition_by_lines_per_task_before_aggregating(
    spark, source, monkeypatch, capsys
):
    monkeypatch.setattr(intermediate, "LINES_PER_TASK", 160)
    frequency_df = Panel.open(spark, source).purchase_frequency
    frequency_df.explain()
    _, pre_shuffle_plan = re.split(
        r"Exchange .*user_key.*, 24\)", capsys.readouterr().out
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert collect_rows(frequency_df, "unique_buyers", "total_trips") == [(10, 48)]


def test_labelling_does_not_shuffle_lines(spark, source, target, shuffled):
    loop = LearningLoop(MasterData.open(spark, source), Warehouse(spark, target))
    loop.adopt_hand_kept()
    with settings(spark, SMALL_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        labels_df = loop.labels_in_hindsight(loop.sources["raw_transactions"])
        assert Counter(row.resolved_by for row in labels_df.collect()) == {
            "unresolved": 3_840
        }
    assert shuffled() < SINGLE_COPY_BYTES / 2
