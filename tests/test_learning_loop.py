"""Tests for three master data loop runs against hand-computed results, with and without crashes."""

import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from tests.compare import read_csv_rows, collect_rows
from tests.inputs import (
    alias,
    make_brand,
    make_category,
    make_line,
    lookup,
    make_receipt,
    make_text_embedding,
    write_inputs,
    write_table,
)
from tillroll.master_data import backfill
from tillroll.master_data.brand_matching import ALIAS_KEY
from tillroll.master_data.jobs import (
    LOOP_FOLDER,
    apply_learned_master_data,
    backfill_learned_labels,
    backfill_spend_shifts,
    disputed_learned_categories,
)
from tillroll.master_data.learning_loop import LearningLoop
from tillroll.master_data.resolution import MasterData
from tillroll.storage.keyed_table import KeyedTable
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming.jobs import stream_labelled_lines

CREATED = {
    1: datetime(2026, 1, 31, 23, 59),
    2: datetime(2026, 2, 1),
    3: datetime(2026, 3, 1),
}
# Each entry pairs a line (run, brand text, product, extracted category) with its expected label.
SCENARIO = [
    ((1, "Moo", "kefir", "Milk"), ("Moo", "exact", "Milk", "extracted")),
    ((1, "Mooo", "kefir", "Milk"), (None, "unresolved", "Milk", "extracted")),
    ((1, "moo co", "kefir", "Milk"), ("Moo", "alias", "Milk", "extracted")),
    ((1, None, "skyr", "Yogurt"), (None, None, "Yogurt", "extracted")),
    ((1, "", "skyr", "Yogurt"), (None, None, "Yogurt", "extracted")),
    ((1, "MOO", "quark", "Milk"), ("Moo", "name", "Milk", "extracted")),
    ((1, "Total", "cream", "Milk"), (None, "ignored", "Yogurt", "file")),
    # Learned in run 1. The conflicting observation has no effect on this or later runs.
    ((2, " MOOO\t", "kefir", "Yogurt"), ("Moo", "learned", "Milk", "learned")),
    # The third product observation and the first brand match only take effect from the next run.
    ((2, "M00", "skyr", "Yogurt"), (None, "unresolved", "Yogurt", "extracted")),
    *[((2, "Mooo", "quark", "Yogurt"), ("Moo", "learned", "Yogurt", "extracted"))] * 3,
    ((3, "m00", "skyr", "Milk"), ("Moo", "learned", "Yogurt", "learned")),
    ((3, "Odd", "kefir", "Yogurt"), (None, "unresolved", "Milk", "learned")),
    # No category is learned: one observation in run 1 conflicts with the three in run 2. The alias
    # was learned from a line that was filtered out in staging.
    ((3, "Mu", "quark", "Milk"), ("Moo", "learned", "Milk", "extracted")),
]
LABELS = [
    (
        f"{i:02d}",
        line[0],
        *label[:3],
        "Dairy" if label[3] == "extracted" else "Chilled",
        label[3],
    )
    for i, (line, label) in enumerate(SCENARIO)
]


def make_lines_for_runs(*runs: int) -> list[dict]:
    excluded_lines = [
        make_line(receipt_id="failed", normalized_brand="Mu", created_at=None)
    ] * (1 in runs)
    return excluded_lines + [
        make_line(
            id=f"{i:02d}",
            created_at=CREATED[run_no],
            normalized_brand=brand_text,
            normalized_name=product,
            granular_category=extracted_category,
        )
        for i, ((run_no, brand_text, product, extracted_category), _) in enumerate(
            SCENARIO
        )
        if run_no in runs
    ]


def write_source(inputs, *runs: int) -> str:
    similar_embeddings = [
        make_text_embedding(text, 1.0, 0.1)
        for text in ("Mooo", "M00", "Mu", "moo co", "Total")
    ]
    return inputs(
        raw_transactions=make_lines_for_runs(*runs),
        raw_receipts=[make_receipt(id="r1")],
        brand_master=[make_brand("Moo", 1.0)],
        brand_aliases=[alias("Moo", "moo co")],
        brand_vectors=[*similar_embeddings, make_text_embedding("Odd", 1.0, 1.0)],
        category_hierarchy=[
            make_category("Milk", "Chilled"),
            make_category("Yogurt", "Chilled"),
        ],
        lookup_lines=[
            *lookup("product_categories", "cream,Yogurt,auto"),
            *lookup("brand_ignore", "total"),
        ],
    )


@pytest.fixture(scope="module")
def three_runs(spark, tmp_path_factory) -> tuple[str, str]:
    source = write_source(
        partial(write_inputs, tmp_path_factory.mktemp("inputs")), 1, 2, 3
    )
    target_dir = str(tmp_path_factory.mktemp("target"))
    apply_learned_master_data(spark, source, target_dir)
    return source, target_dir


@pytest.fixture
def caught_up(three_runs, tmp_path, target) -> str:
    """Copy the output of all three runs to `target` and return a per-test copy of the source."""
    shutil.copytree(three_runs[1], target)
    return str(shutil.copytree(three_runs[0], tmp_path / "source"))


def test_resuming_after_crash_between_merges_produces_same_labels(
    spark, inputs, target, monkeypatch
):
    source = write_source(inputs, 1, 2, 3)
    original_merge = KeyedTable.merge
    # Run 1 crashes after writing only labels and observations; run 2 writes everything but labels.
    failure_points = {
        ("known_aliases", 1),
        ("product_category_lookup", 1),
        ("labelled_lines", 2),
    }

    def merge_or_fail(table, changes, batch_no=None):
        if (failure_point := (Path(table.folder).name, batch_no)) in failure_points:
            failure_points.remove(failure_point)
            raise RuntimeError("power cut")
        original_merge(table, changes, batch_no)

    monkeypatch.setattr(KeyedTable, "merge", merge_or_fail)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="power cut"):
            apply_learned_master_data(spark, source, target)
    assert collect_rows(apply_learned_master_data(spark, source, target)) == LABELS

    master_data = MasterData.open(spark, source)
    loop = LearningLoop(master_data, Warehouse(spark, f"{target}/{LOOP_FOLDER}"))
    loop.run(master_data.sources["raw_transactions"], 3)
    assert collect_rows(loop.labels.read()) == LABELS
    assert collect_rows(loop.aliases.read()) == [
        ("Moo", "m00", "auto", 1),
        ("Moo", "moo co", "manual", 1),
        ("Moo", "mooo", "auto", 4),
        ("Moo", "mu", "auto", 2),
    ]
    assert collect_rows(loop.products.read()) == [
        ("cream", "Yogurt", "auto", "file"),
        ("kefir", "Milk", "auto", "learned"),
        ("skyr", "Yogurt", "auto", "learned"),
    ]
    observation_counts = collect_rows(
        loop.sightings.read(), "normalized_name", "sightings"
    )
    assert observation_counts == [("kefir", 3), ("quark", 5), ("skyr", 3)]
    with pytest.raises(ValueError, match="began on 2026-02-01 2026-03-01"):
        loop.catch_up(
            master_data.sources["raw_transactions"],
            [date(2026, 3, 1), date(2026, 4, 1)],
        )


def test_disputed_category_is_listed_until_manually_overridden(
    spark, inputs, caught_up, target
):
    source = caught_up
    folder = f"{target}/{LOOP_FOLDER}"
    skyr_dispute = ("skyr", "Yogurt", 3, 0, 1, "Milk", 1, True)
    disputes_df = disputed_learned_categories(spark, source, target)
    assert collect_rows(disputes_df) == [
        ("kefir", "Milk", 2, 0, 2, "Yogurt", 2, True),
        skyr_dispute,
    ]
    review_queue = read_csv_rows(f"{folder}/categories_for_review.csv")
    assert [entry["normalized_name"] for entry in review_queue] == ["kefir", "skyr"]

    reviewed_source = inputs(
        raw_transactions=[
            make_line(id="99", normalized_name="kefir", normalized_brand=None)
        ],
        category_hierarchy=[
            make_category("Milk", "Chilled"),
            make_category("Yogurt", "Chilled"),
        ],
        lookup_lines=lookup("product_categories", "kefir,Yogurt,manual"),
    )
    assert (
        collect_rows(
            apply_learned_master_data(spark, reviewed_source, target, overrule=True)
        )
        == LABELS
    )
    loop = LearningLoop(
        MasterData.open(spark, reviewed_source), Warehouse(spark, folder)
    )
    loop.run(loop.sources["raw_transactions"], 4)
    assert collect_rows(loop.labels.read()) == [
        *LABELS,
        ("99", 4, None, None, "Yogurt", "Chilled", "file"),
    ]
    assert collect_rows(
        loop.disputes(MasterData.open(spark, source).panel.stg_transactions)
    ) == [skyr_dispute]


def test_backfill_produces_corrections_without_modifying_stored_labels(
    spark, caught_up, target
):
    corrections_df = backfill_learned_labels(spark, caught_up, target)
    milk = ("Milk", "Chilled", "learned")
    yogurt = ("Yogurt", "Chilled", "learned")
    assert collect_rows(corrections_df) == [
        ("00", 1, "Moo", "Milk", "Dairy", "Moo", "exact", *milk),
        ("01", 1, None, "Milk", "Dairy", "Moo", "learned", *milk),
        ("02", 1, "Moo", "Milk", "Dairy", "Moo", "alias", *milk),
        ("03", 1, None, "Yogurt", "Dairy", None, None, *yogurt),
        ("04", 1, None, "Yogurt", "Dairy", None, None, *yogurt),
        ("08", 2, None, "Yogurt", "Dairy", "Moo", "learned", *yogurt),
    ]
    warehouse = Warehouse(spark, f"{target}/{LOOP_FOLDER}")
    labels_df = LearningLoop(MasterData.open(spark, caught_up), warehouse).labels.read()
    assert collect_rows(labels_df) == LABELS
    corrected_labels = {
        row[0]: row[:2] + row[5:] for row in collect_rows(corrections_df)
    }
    expected = [corrected_labels.get(label[0], label) for label in LABELS]
    assert (
        collect_rows(backfill.apply_corrections(labels_df, corrections_df)) == expected
    )
    assert collect_rows(backfill_spend_shifts(spark, caught_up, target)) == [
        ("2026-03", "brand", "Moo", 2, 0, 4.0),
        ("2026-03", "brand", None, 0, 2, -4.0),
    ]


def test_backfill_applies_manual_overrides_of_learned_aliases(spark, caught_up, target):
    def overwrite_table(table: str, rows: list[dict]) -> None:
        write_table(Path(caught_up, f"{table}.parquet"), table, rows)

    overwrite_table("brand_master", [make_brand("Moo", 1.0), make_brand("Emu")])
    overwrite_table(
        "brand_aliases",
        [alias("Moo", "moo co"), alias("Emu", "mu"), alias("Moo", "MOOO")],
    )
    overwrite_table("lookup_lines", lookup("brand_ignore", "total", "M00"))
    corrections_df = backfill_learned_labels(spark, caught_up, target, overrule=True)
    brand_changes_df = corrections_df.filter("NOT previous_brand <=> master_brand")
    assert collect_rows(
        brand_changes_df,
        "transaction_id",
        "previous_brand",
        "master_brand",
        "resolved_by",
    ) == [
        ("01", None, "Moo", "alias"),
        ("12", "Moo", None, "ignored"),
        ("14", "Moo", "Emu", "alias"),
    ]
    aliases = Warehouse(spark, f"{target}/{LOOP_FOLDER}").keyed(
        "known_aliases", ALIAS_KEY
    )
    assert collect_rows(aliases.read().filter("origin = 'auto'")) == [
        ("Moo", "mooo", "auto", 4)
    ]

    overwrite_table("brand_master", [make_brand("Emu")])
    assert (
        collect_rows(apply_learned_master_data(spark, caught_up, target, overrule=True))
        == LABELS
    )
    assert aliases.read().filter("origin = 'auto'").isEmpty()


def test_stream_applies_learned_mappings_to_later_batches(spark, inputs, target):
    source = write_source(inputs, 1)
    inbox = Path(target, "inbox", "raw_transactions")
    stream_labelled_lines(spark, source, target)
    write_table(inbox / "next.parquet", "raw_transactions", make_lines_for_runs(2))
    labelled_df = stream_labelled_lines(spark, source, target)
    assert collect_rows(labelled_df) == [label for label in LABELS if label[1] < 3]

    overrides = lookup("product_categories", "kefir,Yogurt,manual")
    write_table(Path(source, "lookup_lines.parquet"), "lookup_lines", overrides)
    write_table(inbox / "last.parquet", "raw_transactions", make_lines_for_runs(3))
    last_run_df = stream_labelled_lines(spark, source, target, overrule=True).filter(
        "run_no = 3"
    )
    assert collect_rows(
        last_run_df, "transaction_id", "granular_category", "category_source"
    ) == [
        ("12", "Yogurt", "learned"),
        ("13", "Yogurt", "file"),
        ("14", "Milk", "extracted"),
    ]
