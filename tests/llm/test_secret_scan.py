"""Tests for the secret scanner's random forest false-positive filter. All credentials are fake."""

import random
import string
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import make_documents, random_words, text, with_colliding_columns
from tillroll.llm import dictionary
from tillroll.llm.secret_scan import SecretScanner, find_candidates

DICTIONARY = "account client server value handler request default manager update your here".split()
SCHEMA = "doc_id long, text string, source string, is_secret boolean"
FAKE_KEY = "q7Zp2LmX9vB4nRt8KcW3yHd6"


def labelled_documents(spark, seed: int, count: int):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        random_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        placeholder = "".join(map(str.title, rng.choices(DICTIONARY, k=5)))
        line, path, is_secret = rng.choice(
            [
                (f"api_key = '{random_token}'", "src/app.py", True),
                (f"use {random_token}", None, True),
                (f"api_key = '{random_token}'", "tests/fixtures.py", False),
                (f"checksum {random_token}", "src/app.py", False),
                (f"api_key = '{placeholder}'", "src/app.py", False),
            ]
        )
        context = text(rng.randrange(10**6), 3)
        rows.append((doc_id, f"{context} {line} {context}", path, is_secret))
    return spark.createDataFrame(rows, SCHEMA)


def words(spark, values):
    return spark.createDataFrame([(word,) for word in values], "word string").coalesce(
        1
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("scanner"))


@pytest.fixture(scope="module")
def scanner(spark, folder):
    # Using an Observation makes the session unserialisable, so the model must not reference it.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    train_df = labelled_documents(spark, seed=0, count=500)
    findings_df = find_candidates(train_df).join(
        train_df.select("doc_id", "is_secret"), "doc_id"
    )
    return SecretScanner.fit(
        findings_df, words(spark, DICTIONARY), trees=15, folder=folder
    )


def test_classifies_held_out_findings_by_value_path_and_context(spark, scanner):
    held_out_df = labelled_documents(spark, seed=1, count=300)
    assert find_candidates(held_out_df).count() == 300
    flagged_ids = set(collect_rows(scanner.scan(held_out_df), "doc_id"))
    assert (
        len(flagged_ids ^ set(collect_rows(held_out_df.filter("is_secret"), "doc_id")))
        <= 6
    )


def test_locates_each_candidate_type(spark):
    df = make_documents(
        spark, [f"é PASSWORD: hunter22, db://me:pa55@host {FAKE_KEY} key=short"]
    )
    assert collect_rows(
        find_candidates(df.withColumn("source", F.lit("x"))), "start", "value"
    ) == [
        (12, "hunter22"),
        (30, "pa55"),
        (40, FAKE_KEY),
    ]


def test_finds_long_candidates_and_url_passwords_without_username(spark):
    long_secret, username = "a!" * 500, "m." * 100
    texts = [
        f"db://{username}:{long_secret}@host",
        "redis://:pw@host",
        f"key{' ' * 30}={' ' * 30}{long_secret}",
    ]
    candidates_df = find_candidates(
        make_documents(spark, texts).withColumn("source", F.lit("x"))
    )
    assert collect_by_key(candidates_df, "doc_id", "value") == {
        0: long_secret,
        1: "pw",
        2: long_secret,
    }


def test_dictionary_includes_rare_and_long_words(spark):
    df = make_documents(
        spark, ["Client of a client", f"once 7seven eight8 {'é' * 99}", None]
    )
    assert collect_rows(dictionary.corpus_dictionary(df)) == [
        ("client",),
        ("once",),
        ("é" * 99,),
    ]
    assert dictionary.corpus_dictionary(df.limit(0)).isEmpty()


def test_dictionary_coverage_matches_brute_force_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "PART_WORDS", 50)
    rng = random.Random(0)
    vocabulary = {word for word in random_words(0, 900) if len(word) >= 4}
    fragments = [*sorted(vocabulary)[::9], *random_words(1, 60), "7", "-"]
    values = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5))).title() for _ in range(200)
    }

    def count_covered(value: str) -> int:
        spans = (
            span
            for span in combinations(range(len(value) + 1), 2)
            if span != (0, len(value))
        )
        return len(
            {
                i
                for a, b in spans
                if value[a:b].lower() in vocabulary
                for i in range(a, b)
            }
        )

    df = words(spark, values).toDF("value")
    coverage_df = dictionary.covered_lengths(df, words(spark, vocabulary))
    coverage_df = coverage_df.join(df, F.xxhash64("value") == F.col("digest"))
    assert collect_by_key(coverage_df, "value", "covered") == {
        v: count_covered(v) for v in values if count_covered(v)
    }


def test_loaded_scanner_matches_original_and_threshold_is_inclusive(
    spark, scanner, folder
):
    df = spark.createDataFrame([(1, f"use {FAKE_KEY}", None, None)], SCHEMA)
    finding = scanner.scan(df).first()
    loaded_scanner = SecretScanner.load(spark, folder)
    assert loaded_scanner.scan(df, min_probability=finding.probability).collect() == [
        finding
    ]


def test_fit_rejects_single_class_training_data(spark):
    findings_df = find_candidates(labelled_documents(spark, 0, 5)).withColumn(
        "is_secret", F.lit(True)
    )
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(findings_df, words(spark, []))


def test_edge_case_rows(spark, scanner):
    line = f"api_key = '{FAKE_KEY}'"
    rows = [
        (1, None, "src/app.py", None),
        (2, "", None, None),
        (3, "word " * 200_000 + line, "src/app.py", None),
        *[(None, line, None, None)] * 2,
    ]
    df = with_colliding_columns(spark.createDataFrame(rows, SCHEMA), "before", "clues")
    digest = sha256(FAKE_KEY.encode()).hexdigest()
    assert collect_rows(scanner.scan(df).drop("probability")) == [
        (3, "src/app.py", 1_000_011, 24, digest),
        *[(None, None, 11, 24, digest)] * 2,
    ]
    assert scanner.scan(df.limit(0)).isEmpty()
