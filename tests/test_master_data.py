"""Tests for brand, product and store master data. All misspellings are synthetic."""

import math
import random
from collections import defaultdict
from difflib import SequenceMatcher
from itertools import product
from statistics import mean
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import Observation

from tests.compare import (
    assert_same_rows,
    collect_by_key,
    read_csv_rows,
    run_sql_definition,
    collect_rows,
    run_sql,
)
from tests.inputs import (
    alias,
    make_brand,
    make_category,
    make_line,
    lookup,
    page,
    make_receipt,
    make_response,
    make_osm_shop,
    make_text_embedding,
    write_table,
)
from tillroll.master_data import jobs, stores
from tillroll.master_data.brand_reranking import WEIGHTS
from tillroll.operators.text_overlap import overlap_join
from tillroll.sources.schemas import TABLES
from tillroll.storage.scratch import as_table
from tillroll.storage.warehouse import Warehouse


def make_branded_lines(*texts):
    return [make_line(normalized_brand=text) for text in texts]


def make_embedding_at_cosine(text, cosine):
    return make_text_embedding(text, 7 * cosine, 7 * math.sqrt(1 - cosine**2))


def test_brand_index_rejects_invalid_entries_and_reflects_updates(
    spark, inputs, target
):
    aliases = [
        alias("Bare", "bar", 0.0, 5.0),
        alias("Bare", "bar", 3.0, 4.0),
        alias("Bare", "bar", 0.0),
    ]
    aliases += [alias("Gone", "gon", 1.0), alias("Moo", None, 1.0)]
    initial_source = inputs(
        brand_master=[make_brand("Moo", 3.0, 4.0), make_brand("Bare")],
        brand_aliases=aliases,
    )
    updated_brand = make_brand(
        "Moo", 2.0, manufacturer="Dairy Co", embedding_string="mooh"
    )
    updated_source = inputs(brand_master=[updated_brand])

    def build_entries(source):
        index_df = jobs.build_brand_index(spark, source, target)
        return collect_rows(
            index_df.selectExpr("entry_text", "slice(embedding, 1, 2)", "manufacturer")
        )

    assert (
        build_entries(initial_source)
        == build_entries(initial_source)
        == [("bar", [0.0, 1.0], ""), ("moo", [0.6, 0.8], "")]
    )
    rejected_df = Warehouse(spark, target).read("rejected_index_entries")
    assert collect_by_key(rejected_df, "entry_text", "problem") == {
        "bar": "all_zero",
        "bare": "no_vector",
        "gon": "unknown_brand",
        None: "no_text",
    }
    assert build_entries(updated_source) == [("mooh", [1.0, 0.0], "Dairy Co")]


def test_confidence_threshold_is_applied_before_rounding(spark, inputs, target):
    source = inputs(
        raw_transactions=make_branded_lines(
            "sure", "almost", "zero", "no vector", "Moo", " MISC"
        ),
        brand_vectors=[
            *[make_text_embedding("sure", 19.0, 6.0, 1.0, 1.0, 1.0)] * 2,
            make_embedding_at_cosine("almost", 0.94996),
            make_text_embedding("zero"),
        ],
        brand_master=[make_brand("Moo", 1.0), make_brand("MOO", 3.0)],
        lookup_lines=lookup("brand_ignore", "misc "),
    )
    matches_df = jobs.match_new_brands(spark, source, target)
    assert collect_rows(
        matches_df, "input_brand", "matched_brand", "similarity", "is_confident"
    ) == [
        ("almost", "MOO", 0.95, False),
        ("no vector", "", 0.0, False),
        ("sure", "MOO", 0.95, True),
        ("zero", "", 0.0, False),
    ]
    review_queue = [
        row["input_brand"] for row in read_csv_rows(f"{target}/brands_for_review.csv")
    ]
    assert review_queue == ["almost", "no vector", "zero"]
    accepted_df = Warehouse(spark, target).read("confident_brand_matches")
    assert collect_rows(accepted_df, "input_brand") == [("sure",)]


def test_empty_index_returns_all_inputs_as_unmatched(spark, inputs):
    source = inputs(
        raw_transactions=make_branded_lines("new"),
        brand_vectors=[make_text_embedding("new", 1.0)],
    )
    assert collect_rows(jobs.match_new_brands(spark, source)) == [
        ("new", "", 0.0, False, False, "", "")
    ]
    approximate_df = jobs.approx_brand_matches(spark, source)
    assert collect_rows(approximate_df) == [("new", None, None, None, None, False)]


def test_brand_rules_apply_in_order(spark, inputs):
    source = inputs(
        raw_transactions=make_branded_lines(
            "Misc", "misc", " moo\t", "MU", "orphan", "Mooo", "Far"
        ),
        brand_master=[make_brand("Misc"), make_brand("Moo", 1.0), make_brand("Emu")],
        brand_aliases=[
            alias("Emu", "moo"),
            alias("Moo", "mu"),
            alias("Emu", "mu"),
            alias("X", "orphan"),
        ],
        brand_vectors=[
            make_embedding_at_cosine("Mooo", 0.99),
            make_embedding_at_cosine("MU", 0.99),
            make_embedding_at_cosine("Far", 0.5),
        ],
        lookup_lines=lookup("brand_ignore", "MISC"),
    )
    assert collect_rows(jobs.resolve_brands(spark, source).drop("line_count")) == [
        (" moo\t", "Moo", "name"),
        ("Far", None, "unresolved"),
        ("MU", "Emu", "alias"),
        ("Misc", "Misc", "exact"),
        ("Mooo", "Moo", "vector"),
        ("misc", None, "ignored"),
        ("orphan", None, "unresolved"),
    ]


def test_alias_merge_is_idempotent(spark, inputs, target):
    texts = ["Mooo", "MOOO ", "Mu", "MOO"]
    source = inputs(
        raw_transactions=make_branded_lines(*texts),
        brand_master=[make_brand("Moo", 1.0)],
        brand_aliases=[
            alias("Moo", "mu"),
            alias("Moo", "mu"),
            alias("Moo", "m."),
            alias(None, "x"),
        ],
        brand_vectors=[make_embedding_at_cosine(text, 0.99) for text in texts],
    )
    expected = [
        ("Moo", "m.", "manual", 0),
        ("Moo", "mooo", "auto", 2),
        ("Moo", "mu", "manual", 1),
    ]
    assert collect_rows(jobs.merge_confident_aliases(spark, source, target)) == expected
    assert collect_rows(jobs.merge_confident_aliases(spark, source, target)) == expected


def test_approximate_matching_has_high_recall_on_similar_sample_brands(spark, sample):
    candidates = run_sql_definition(sample, "brand_match_candidates")
    exact_scores = {
        row["input_brand"]: row["similarity"]
        for row in candidates
        if row["rank_no"] == 1
    }
    approx_scores = collect_by_key(
        jobs.approx_brand_matches(spark, sample), "input_brand", "similarity"
    )
    assert approx_scores.keys() == exact_scores.keys()
    similar_texts = [text for text in exact_scores if exact_scores[text] >= 0.9]
    assert (
        mean(
            approx_scores[text] == pytest.approx(exact_scores[text])
            for text in similar_texts
        )
        >= 0.98
    )


def test_purchase_features_outweigh_slightly_higher_vector_similarity(spark, inputs):
    source = inputs(
        raw_transactions=[
            make_line(normalized_brand="Mo."),
            make_line(normalized_brand="Mlk", store_name=None),
        ],
        brand_vectors=[
            make_text_embedding("Mo.", 1.0),
            make_text_embedding("Mlk", 0.0, 0.0, 1.0),
        ],
        brand_master=[
            make_brand("Mop", 1.0, 0.1, retailer_owner="Rival"),
            make_brand("Moo", 1.0, 0.3, retailer_owner="Corner Group"),
            make_brand("Zap", 0.0, 0.1, 1.0),
            make_brand("Malko", 0.0, 0.3, 1.0),
        ],
        store_lookup=[{"store_name": "Corner", "retailer_group": "Corner Group"}],
        lookup_lines=lookup("brand_categories", "Moo,Milk", "Moo,Milk", "Mop,Cleaning"),
    )
    ranked_df = jobs.rerank_brand_candidates(spark, source)
    assert ranked_df.count() == 8
    columns = ["master_brand", "vector_rank", "category_score", "ownership_score"]
    assert collect_rows(ranked_df.where("rank_no = 1"), *columns) == [
        ("Malko", 2, 0.5, 0.5),
        ("Moo", 2, 1.0, 1.0),
    ]


def test_reranking_outperforms_vector_ranking_on_held_out_aliases(
    spark, data_dir, tmp_path
):
    source = data_dir / "sf0.1"
    for table in TABLES.keys() - {"brand_aliases"}:
        (tmp_path / f"{table}.parquet").symlink_to(source / f"{table}.parquet")
    write_table(tmp_path / "brand_aliases.parquet", "brand_aliases", [])
    ground_truth = dict(
        run_sql(source, "SELECT alias_string, lower(master_brand) FROM brand_aliases")[
            1
        ]
    )
    ranked_pdf = jobs.rerank_brand_candidates(spark, str(tmp_path)).toPandas()
    ranked_pdf["truth"] = ranked_pdf.input_brand.str.lower().map(ground_truth)
    ranked_pdf = ranked_pdf.dropna(subset="truth")
    is_held_out = ranked_pdf.truth.map(lambda name: crc32(name.encode()) % 2 == 0)
    train_pdf = ranked_pdf[~is_held_out]
    held_out_pdf = ranked_pdf[is_held_out]

    def compute_accuracy(pdf, scores):
        top_pdf = pdf.loc[scores.groupby(pdf.input_brand).idxmax()]
        return (top_pdf.master_brand.str.lower() == top_pdf.truth).mean()

    def evaluate_weights(weights, pdf=train_pdf):
        return compute_accuracy(pdf, pdf[list(WEIGHTS)] @ weights)

    rerank_accuracy = compute_accuracy(ranked_pdf, -ranked_pdf.rank_no)
    vector_accuracy = compute_accuracy(ranked_pdf, -ranked_pdf.vector_rank)
    assert rerank_accuracy >= max(0.95, vector_accuracy + 0.02)
    # Weights fitted on half of the brands must generalize to the held-out half.
    fitted_weights = max(product([1, 3, 9], repeat=len(WEIGHTS)), key=evaluate_weights)
    baseline = compute_accuracy(held_out_pdf, -held_out_pdf.vector_rank)
    assert evaluate_weights(fitted_weights, held_out_pdf) >= max(0.95, baseline + 0.01)


def test_brand_with_many_aliases_does_not_displace_other_candidates(spark, inputs):
    source = inputs(
        raw_transactions=make_branded_lines("Mo."),
        brand_vectors=[make_text_embedding("Mo.", 1.0)],
        brand_master=[
            make_brand("Mop", 1.0),
            make_brand("Moo", 1.0, 0.5),
            make_brand("Far", 0.0, 1.0),
        ],
        brand_aliases=[alias("Mop", f"mop {i}", 1.0, 0.01) for i in range(30)],
    )
    ranked_df = jobs.rerank_brand_candidates(spark, source, brands=2)
    assert collect_rows(ranked_df, "vector_rank", "master_brand") == [
        (1, "Mop"),
        (2, "Moo"),
    ]


def test_learned_aliases_and_categories_are_reusable_across_runs(spark, inputs, target):
    master_tables = {
        "brand_master": [make_brand("Moo", 1.0)],
        "category_hierarchy": [make_category("Milk")],
    }
    initial_source = inputs(
        raw_transactions=make_branded_lines(*["Mooo"] * 3),
        brand_vectors=[make_embedding_at_cosine("Mooo", 0.99)],
        **master_tables,
    )
    jobs.merge_confident_aliases(spark, initial_source, target)
    jobs.category_auto_confirm(spark, initial_source, target)
    mislabeled_line = make_line(normalized_brand="MOOO", granular_category="Cream")
    next_source = inputs(raw_transactions=[mislabeled_line], **master_tables)

    def resolve_brand_and_category(**options):
        resolved = jobs.resolve_brands(spark, next_source, **options).first()
        overridden = jobs.category_override(spark, next_source, **options).first()
        return resolved.master_brand, resolved.resolved_by, overridden.granular_category

    assert resolve_brand_and_category() == (None, "unresolved", "Cream")
    assert resolve_brand_and_category(learned=target) == ("Moo", "alias", "Milk")


def test_default_encoder_embeds_aliases_near_their_brands(spark, sample):
    encoded_rows = jobs.encode_brand_names(spark, sample).collect()
    vectors = {row.brand_text: np.array(row.embedding) for row in encoded_rows}
    canonical_vectors = np.array(
        [row.embedding for row in encoded_rows if row.is_canonical]
    )
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)

    _, pairs = run_sql(
        sample,
        """
        SELECT DISTINCT trim(lower(master_brand), ' '), trim(lower(alias_string), ' ')
        FROM brand_aliases SEMI JOIN brand_master USING (master_brand) WHERE alias_string <> ''
        """,
    )
    ranks = [
        int(
            np.sum(
                canonical_vectors @ vectors[text]
                >= vectors[name] @ vectors[text] - 1e-12
            )
        )
        for name, text in pairs
    ]
    assert mean(rank <= 3 for rank in ranks) >= 0.9


def test_custom_encoder_output_is_normalized_and_validated(spark, inputs):
    source = inputs(
        raw_transactions=make_branded_lines(" Moo", "MOO", "???", " ", "long " * 2000)
    )
    assert jobs.encode_brand_names(spark, source).count() == 3

    def make_encoder_loader(dimensions):
        return lambda: lambda texts: np.full((len(texts), dimensions), 2.0)

    encoded_df = jobs.encode_brand_names(
        spark, source, load_encoder=make_encoder_loader(384)
    )
    assert encoded_df.first().embedding == pytest.approx([384**-0.5] * 384)
    with pytest.raises(PythonException, match="384 values"):
        jobs.encode_brand_names(spark, source, load_encoder=make_encoder_loader(3))


def test_encoder_matches_texts_without_stored_embeddings(spark, inputs, target):
    source = inputs(
        raw_transactions=make_branded_lines("CREME D'OR", "Crme dor", "Crème d'Or"),
        brand_master=[make_brand("Crème d'Or"), make_brand("Moo")],
    )
    jobs.match_new_brands(spark, source, target)
    matches_df = jobs.match_brands_with_encoder(spark, source, target)
    assert collect_rows(matches_df, "input_brand", "matched_brand", "is_confident") == [
        ("CREME D'OR", "Crème d'Or", True),
        ("Crme dor", "Crème d'Or", False),
    ]
    assert Warehouse(spark, target).read("confident_brand_matches").isEmpty()
    assert len(read_csv_rows(f"{target}/brands_for_review.csv")) == 2
    low_threshold_df = jobs.match_brands_with_encoder(spark, source, threshold=0.1)
    assert collect_rows(low_threshold_df, "is_confident") == [(True,), (True,)]


def test_confirmed_category_is_never_overwritten(spark, inputs, target):
    def make_product_lines(name, *categories):
        return [
            make_line(normalized_name=name, granular_category=category)
            for category in categories
        ]

    lines = make_product_lines("sure", "Milk", "Milk", "Milk") + make_product_lines(
        "rare", "Milk", "Milk", ""
    )
    lines += make_product_lines("torn", "Milk", "Cream", "Cream") + make_product_lines(
        "decided", "Milk", "Cream"
    )
    manual_overrides = lookup(
        "product_categories", "decided,,", "decided,Butter,ann", "decided,Milk,bob"
    )
    source = inputs(
        raw_transactions=lines,
        lookup_lines=manual_overrides,
        category_hierarchy=[make_category("Butter", "Fats")],
    )
    statuses = collect_by_key(
        jobs.category_auto_confirm(spark, source, target), "normalized_name", "status"
    )
    assert statuses == {
        "sure": "confirmed",
        "rare": "new",
        "torn": "conflict",
        "decided": "known",
    }
    overridden_df = jobs.category_override(spark, source).where(
        "category_source = 'lookup'"
    )
    assert (
        collect_rows(overridden_df, "granular_category", "parent_category")
        == [("Butter", "Fats")] * 2
    )

    next_source = inputs(
        raw_transactions=make_product_lines("sure", *["Cream"] * 3)
        + make_product_lines("rare", *["Milk"] * 3)
    )
    jobs.category_auto_confirm(spark, next_source, target)
    stored_df = (
        Warehouse(spark, target)
        .keyed("product_category_lookup", ["normalized_name"])
        .read()
    )
    assert collect_rows(stored_df) == [
        ("decided", "Butter", "ann"),
        ("rare", "Milk", "auto"),
        ("sure", "Milk", "auto"),
    ]


def test_near_duplicate_names_are_paired_and_clustered_transitively(spark, inputs):
    name_variants = [
        "wholemilk",
        "whole milk",
        "whole milk",
        "whole milk 1",
        "whole milk 1 l",
    ]
    names = [*name_variants, "EGG", "Egg", "egg", "eggs", "bread", "braed", "", None]
    source = inputs(
        raw_transactions=[make_line(normalized_name=name) for name in names]
    )
    assert collect_rows(jobs.near_duplicate_product_names(spark, source)) == [
        ("EGG", "Egg", 0, 1, 1),
        ("EGG", "egg", 0, 1, 1),
        ("Egg", "egg", 0, 1, 1),
        ("whole milk", "whole milk 1", 2, 2, 1),
        ("whole milk", "wholemilk", 1, 2, 1),
        ("whole milk 1", "whole milk 1 l", 2, 1, 1),
    ]
    clusters_df = jobs.product_name_clusters(spark, source)
    assert collect_rows(
        clusters_df.groupBy("preferred_name", "cluster_size", "cluster_lines").count()
    ) == [
        ("EGG", 3, 3, 3),
        ("braed", 1, 1, 1),
        ("bread", 1, 1, 1),
        ("eggs", 1, 1, 1),
        ("whole milk", 4, 5, 4),
    ]


def test_products_link_by_brand_name_and_pack_size(spark, inputs):
    def make_purchase(name, brand_text, size=None, unit=None):
        pack_fields = {"weight_or_volume": size, "unit_of_measure": unit}
        return make_line(
            normalized_name=name, normalized_brand=brand_text, **pack_fields
        )

    feed_products = [
        {
            "code": "1",
            "product_name": "Crème fraîche",
            "brands": "MOO,Dairy Co",
            "quantity": "1 l",
        },
        {
            "code": "2",
            "product_name": "Crème fraîche",
            "brands": "Moo",
            "quantity": "50 cl",
        },
        {
            "code": "3",
            "product_name": "Crème fraîche",
            "brands": "Rival",
            "quantity": "0,25 l",
        },
        {
            "code": "4",
            "product_name": "Creme fraiche",
            "quantity": "1 l",
            "nutriscore_grade": "d",
        },
        {"code": None, "product_name": "Butter", "brands": "Moo"},
    ]
    source = inputs(
        raw_transactions=[
            make_purchase("creme fraiche", "Moo", 0.5, "L"),
            make_purchase("Creme fraiche", "mu", 500.0, "ml"),
            make_purchase("creme fraiches 250ml", "Moo", 0.25, "l"),
            make_purchase("creme fraiche", None, 1.0, "l"),
            make_purchase("creme fraiche", "Moo"),
            make_purchase("butter", "Moo"),
        ],
        product_pages=[page(1, feed_products), page(2, feed_products)],
        brand_master=[make_brand("Moo")],
        brand_aliases=[alias("Moo", "mu")],
    )
    linked_df = jobs.link_products_to_feed(spark, source)
    assert collect_rows(
        linked_df,
        "brand_name",
        "normalized_name",
        "line_count",
        "link_status",
        "barcode",
    ) == [
        ("", "creme fraiche", 1, "name_only", None),
        ("Moo", "butter", 1, "unlinked", None),
        ("Moo", "creme fraiche", 3, "same_pack", "2"),
        ("Moo", "creme fraiches 250ml", 1, "other_pack", "1"),
    ]
    assert collect_rows(
        linked_df.where("brand_name = ''"), "nutriscore", "match_score"
    ) == [("d", 0.5)]


def test_product_linking_has_high_precision_and_recall_on_misspelled_names(
    spark, sample, inputs
):
    rng, catalogue = random.Random(0), {}
    for row in run_sql_definition(sample, "ingest_product_feed"):
        name = (row["product_name"] or "").lower()
        brand = row["primary_brand"].lower()
        if (
            len(name) > 12
            and brand
            and f"{name}{brand}".replace(" ", "").encode().isalpha()
        ):
            catalogue[brand.replace(" ", ""), name.replace(" ", "")] = None
    lines, feed_products, ground_truth = [], [], {}
    for i, (brand, name) in enumerate(sorted(catalogue)):
        noisy_chars = list(name)
        for position in rng.sample(range(len(name)), i % 3):
            noisy_chars[position] = rng.choice(["", "x"])
        lines.append(
            make_line(normalized_name="".join(noisy_chars), normalized_brand=brand)
        )
        if i % 2:
            feed_products.append(
                {"code": str(i), "product_name": name, "brands": brand}
            )
            ground_truth[brand, "".join(noisy_chars)] = str(i)
    source = inputs(raw_transactions=lines, product_pages=[page(1, feed_products)])
    linked_rows = (
        jobs.link_products_to_feed(spark, source).dropna(subset="barcode").collect()
    )
    true_positives = sum(
        ground_truth.get((row.brand_name, row.normalized_name)) == row.barcode
        for row in linked_rows
    )
    assert len(ground_truth) > 100
    assert true_positives >= 0.98 * max(len(linked_rows), len(ground_truth))


def test_branch_matching_prunes_most_candidate_pairs(spark, data_dir, monkeypatch):
    observation, pair_counts = Observation(), []

    def spy_overlap_join(branches_df, labels_df, *args):
        texts_df = branches_df.select("chain", "printed").distinct()
        pair_counts.append(texts_df.join(labels_df, "chain").count())
        return as_table(overlap_join(branches_df, labels_df, *args, observation))

    monkeypatch.setattr(stores, "overlap_join", spy_overlap_join)
    jobs.enrich_store_locations(spark, str(data_dir / "sf0.1"))
    assert 0 < observation.get["join_rows"] < pair_counts[0] / 4


def test_branches_match_within_chain_at_or_above_threshold(spark, inputs, target):
    branch_names = ["\tABCD ", "abcx", "abxy", "newtown high st", "", None]
    shops = [
        make_osm_shop(7, "CORNER", city="Abcd"),
        make_osm_shop(5, branch="abcd"),
        make_osm_shop(1, "Rival", city="abxy"),
    ]
    shops += [
        make_osm_shop(9, city="Newtown", street="High Street"),
        make_osm_shop(2, lat=None, city="abxy"),
    ]
    source = inputs(
        raw_receipts=[make_receipt(store_branch=text) for text in branch_names]
        + [make_receipt(store_name="")],
        map_responses=[make_response(shops)],
    )
    enriched_df = jobs.enrich_store_locations(spark, source, target)
    assert collect_rows(enriched_df, "store_branch", "osm_id", "match_score") == [
        ("", None, 0.0),
        ("\tABCD ", 5, 1.0),
        ("abcx", 5, 0.75),
        ("abxy", None, 0.0),
        ("newtown high st", 9, 0.882),
    ]
    assert jobs.enrich_store_locations(spark, inputs(), target).isEmpty()
    assert Warehouse(spark, target).read("store_locations_enriched").count() == 5


def test_sample_branch_matches_equal_brute_force(spark, data_dir):
    source = str(data_dir / "sf0.001")
    labels_by_chain = defaultdict(list)
    for shop in run_sql_definition(source, "ingest_store_map"):
        for text in (
            shop["city"],
            shop["branch"],
            shop["street"],
            "{city} {street}".format(**shop),
        ):
            if shop["lat"] is not None and text.strip():
                labels_by_chain[shop["store_name"].upper()].append(
                    (text.lower(), shop["osm_id"])
                )

    def find_best_match(store, branch):
        scores = [
            (
                -SequenceMatcher(
                    None, branch.lower().strip(), text, autojunk=False
                ).ratio(),
                osm_id,
            )
            for text, osm_id in labels_by_chain[store.upper()]
        ]
        score, osm_id = min(scores, default=(0, None))
        return (osm_id, round(-score, 3)) if -score >= 0.75 else (None, 0.0)

    _, branches = run_sql(
        source,
        "SELECT DISTINCT store_name, ifnull(store_branch, '')"
        " FROM raw_receipts WHERE store_name <> ''",
    )
    enriched_df = jobs.enrich_store_locations(spark, source)
    assert_same_rows(
        enriched_df.select("store_name", "store_branch", "osm_id", "match_score"),
        [(*branch, *find_best_match(*branch)) for branch in branches],
    )


def test_province_stays_empty_when_missing_for_all_shops(spark, inputs):
    filled_df = jobs.fill_location_provinces(
        spark,
        inputs(map_responses=[make_response([make_osm_shop(1), make_osm_shop(2)])]),
    )
    assert (
        collect_rows(filled_df, "province", "province_source", "distance_km")
        == [("", "none", None)] * 2
    )


def test_seed_lookups_are_written_sorted_by_name(spark, sample, target):
    brands_df = jobs.build_brand_lookup(spark, sample, target)
    csv_rows = [
        (row["brand_name"],) for row in read_csv_rows(f"{target}/proposed_brands.csv")
    ]
    assert csv_rows == collect_rows(brands_df, "brand_name")
    stores_df = jobs.build_store_lookup(spark, sample, target)
    csv_rows = [
        (row["store_name"],) for row in read_csv_rows(f"{target}/proposed_stores.csv")
    ]
    assert csv_rows == collect_rows(stores_df, "store_name")
