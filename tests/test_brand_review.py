"""Review decisions update the four brand tables atomically and idempotently."""

import pytest

from tests.compare import collect_rows
from tests.inputs import (
    make_brand,
    make_category,
    make_line,
    lookup,
    make_text_embedding,
)
from tillroll.master_data import brand_review, jobs
from tillroll.sources.tables import Sources
from tillroll.storage.warehouse import Warehouse

TEXTS = [
    "Moo",
    "Mooh",
    "MOOH",
    "Zest",
    "Zestt",
    "Zst",
    "Total",
    "TOTAL ",
    "Torn",
    "Stray",
]
DECISIONS = """input_brand,decision,master_brand
Mooh,alias,Moo
MOOH,alias,Moo
Zest,new_brand,
Zest,new_brand,Moo
Zst,alias,Zest
Total,ignore,
Torn,ignore,
Torn,new_brand,
Stray,alias,Nobody
Moo,approve,
"""


def tables(**overrides) -> dict:
    zest_lines = [
        make_line(normalized_brand="Zest", granular_category=category)
        for category in (" Tea ", "Junk")
    ]
    return {
        "raw_transactions": [
            *zest_lines,
            *(make_line(normalized_brand=brand) for brand in TEXTS),
        ],
        "brand_master": [make_brand("Moo", 1.0)],
        "brand_vectors": [
            make_text_embedding("Mooh", 2.0, 1.0),
            make_text_embedding("MOOH", 1.0, 1.0),
            make_text_embedding("Zest", 0.0, 0.0, 1.0),
            make_text_embedding("Zestt", 0.0, 0.1, 1.0),
        ],
        "category_hierarchy": [make_category("Milk"), make_category("Tea")],
        "lookup_lines": lookup("brand_categories", "Moo,Milk", "Moo,Milk", "Moo,"),
        **overrides,
    }


def test_decisions_file_is_applied_idempotently_and_used_by_downstream_jobs(
    spark, inputs, target, tmp_path
):
    source = inputs(**tables())
    decisions_path = tmp_path / "decisions.csv"
    decisions_path.write_text(DECISIONS)
    for _ in range(2):
        assert collect_rows(
            jobs.apply_brand_review(spark, source, target, str(decisions_path))
        ) == [
            ("MOOH", "alias", None, "Moo", "alias", 1, 1),
            ("Moo", None, "Moo", "Moo", "exact", 1, 1),
            ("Mooh", "alias", None, "Moo", "alias", 1, 1),
            ("Stray", None, None, None, "unresolved", 1, 0),
            ("TOTAL ", None, None, None, "ignored", 1, 0),
            ("Torn", None, None, None, "unresolved", 1, 0),
            ("Total", "ignore", None, None, "ignored", 1, 0),
            ("Zest", "new_brand", None, "Zest", "exact", 3, 2),
            ("Zestt", None, None, "Zest", "vector", 1, 2),
            ("Zst", "alias", None, "Zest", "alias", 1, 2),
        ]
    (edition,) = brand_review.review_editions(Warehouse(spark, target)).newest_first()
    aliases_df = edition.outputs.read("brand_aliases").selectExpr(
        "alias_string", "embedding[0]"
    )
    assert collect_rows(aliases_df) == [("mooh", 1.0), ("zst", None)]
    assert collect_rows(
        edition.outputs.read(brand_review.REJECTED), "input_brand", "problem"
    ) == [
        ("Moo", "unknown_decision"),
        ("Stray", "unknown_brand"),
        *[("Torn", "contradicted")] * 2,
    ]
    review_queue_df = jobs.match_new_brands(spark, source, learned=target).filter(
        "NOT is_confident"
    )
    assert collect_rows(review_queue_df, "input_brand") == [("Stray",), ("Torn",)]


def test_reviews_are_atomic_and_cumulative(spark, inputs, target, monkeypatch):
    warehouse = Warehouse(spark, target)
    original_replace = Warehouse.replace

    def apply_review(source: str, *decisions: tuple):
        schema = "input_brand string, decision string, master_brand string"
        decisions_df = spark.createDataFrame(decisions, schema).coalesce(1)
        return brand_review.apply_decisions(
            decisions_df, Sources(spark, source), warehouse
        )

    def failing_replace(outputs, name, *args):
        if name == "brand_ignore":
            raise RuntimeError("power cut")
        return original_replace(outputs, name, *args)

    apply_review(
        inputs(**tables()), ("Zest", "new_brand", None), ("Torn", "new_brand", None)
    )
    updated_source = inputs(
        **tables(brand_master=[make_brand("Zest", manufacturer="Citrus Co")])
    )
    new_decisions = [("Stray", "new_brand", None), ("Total", "ignore", None)]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Warehouse, "replace", failing_replace)
        apply_review(updated_source, *new_decisions)
    committed_df = (
        brand_review.review_editions(warehouse).current().outputs.read("brand_master")
    )
    assert collect_rows(committed_df, "master_brand") == [
        ("Moo",),
        ("Torn",),
        ("Zest",),
    ]

    reviewed_sources = apply_review(updated_source, *new_decisions).after
    manufacturers = collect_rows(
        reviewed_sources["brand_master"], "master_brand", "manufacturer"
    )
    assert manufacturers == [("Stray", None), ("Torn", None), ("Zest", "Citrus Co")]
    assert collect_rows(reviewed_sources.lookup("brand_ignore"), "ignored_brand") == [
        ("Total",)
    ]
