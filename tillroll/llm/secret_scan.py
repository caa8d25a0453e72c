"""Detect credentials in documents with regex matching followed by a random forest classifier.

The patterns favour recall and also match long words, identifiers, checksums and placeholders. The
classifier is trained on labelled findings to filter out these false positives, using a candidate's
length, character class transitions, dictionary coverage, path and surrounding words. Context tokens
are target encoded, so the feature vector has a fixed size regardless of the vocabulary.
"""

import math
import re
import string
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import or_zero
from tillroll.functions.text import or_empty
from tillroll.functions.vectors import from_matrix
from tillroll.llm.dictionary import covered_lengths
from tillroll.llm.steps import make_arrow_udf, bounded_sample, broadcast_model, stored
from tillroll.llm.words import letter_words
from tillroll.storage.warehouse import Warehouse

# Matches a value assigned to a credential-like name, a password in a URL, or any long token.
CANDIDATE = re.compile(
    r"(?i:password|passwd|passphrase|pwd|secret|token|key|credential)[A-Za-z0-9_]*"
    r"""["']?[ \t]*(?:=>|:=|=|:)[ \t]*["']?([^\t-\r "'`,;]{6,})"""
    r"|://[^\t-\r :/@]*:([^\t-\r /@]+)@"
    r"|([A-Za-z0-9+/_-]{20,})"
)
CANDIDATE_FIELDS = {
    "start": pa.int32(),
    "before": pa.string(),
    "value": pa.string(),
    "after": pa.string(),
}
CANDIDATES_TYPE = "array<struct<start:int, before:string, value:string, after:string>>"
CONTEXT_CHARACTERS = 40
FINDING = ["path", "before", "value", "after"]

CHARACTER_CLASSES = {
    **dict.fromkeys(string.ascii_lowercase, "lower"),
    **dict.fromkeys(string.ascii_uppercase, "upper"),
    **dict.fromkeys(string.digits, "digit"),
}
TRANSITIONS = list(product(("lower", "upper", "digit", "other"), repeat=2))
CONTEXT_PREFIXES = ("sign:", "path:", "before:", "after:")
# Pseudo-count, split evenly between the labels, that shrinks rare tokens' encodings towards zero.
SMOOTHING_COUNT = 4
# Training uses out-of-fold target encodings to prevent label leakage.
NUM_FOLDS = 5
TRAINING_TASKS = 8


def _extract_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    has_match = pc.match_substring_regex(texts, CANDIDATE.pattern).fill_null(False)
    for row in np.flatnonzero(np.asarray(has_match)):
        text = texts[row].as_py()
        for match in CANDIDATE.finditer(text):
            start, end = match.span(match.lastindex)
            before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
            after = text[end : end + CONTEXT_CHARACTERS]
            candidates[row].append((start, before, text[start:end], after))
    return pa.array(candidates, pa.list_(pa.struct(CANDIDATE_FIELDS)))


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per candidate secret, with its surrounding text.

    The columns are `doc_id`, `path`, `start`, `before`, `value` and `after`. Add a boolean
    `is_secret` label to use the rows as training data for `SecretScanner.fit`.
    """
    extract_udf = make_arrow_udf(
        documents.sparkSession, _extract_candidates, CANDIDATES_TYPE
    )
    candidates = extract_udf(F.make_valid_utf8("text")).alias("found")
    extracted = documents.select("doc_id", F.col(path_column).alias("path"), candidates)
    return extracted.select("doc_id", "path", F.inline("found"))


def _compute_value_features(value: str, covered_length: int) -> list[float]:
    """Compute length, entropy, dictionary coverage and character class transition rates."""
    size = max(len(value), 1)
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
    bigrams = Counter(
        pairwise(CHARACTER_CLASSES.get(character, "other") for character in value)
    )
    class_changes = sum(
        count for (first, second), count in bigrams.items() if first != second
    )
    counts = [
        covered_length,
        class_changes,
        *(bigrams[transition] for transition in TRANSITIONS),
    ]
    return [len(value), entropy, *(count / size for count in counts)]


def _context_tokens() -> Column:
    """Return a candidate's context tokens, each prefixed with its context type."""

    def tokenize(column: str) -> Column:
        return letter_words(F.regexp_replace(column, r"(?<=\p{Ll})(?=\p{Lu})", " "))

    def add_prefix(prefix: str, tokens: Column) -> Column:
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    operator = F.array(F.regexp_extract(or_empty("before"), r"([=:])\W*$", 1))
    before = F.slice(F.reverse(tokenize("before")), 1, 3)
    after = F.slice(tokenize("after"), 1, 2)
    return F.concat(
        *map(add_prefix, CONTEXT_PREFIXES, [operator, tokenize("path"), before, after])
    )


def _target_encode_context(labelled: DataFrame) -> DataFrame:
    """Target encode each context token (`clue`) from -1 (false positive) to 1 (secret).

    `leanings` holds one out-of-fold encoding per fold, followed by the encoding over all folds.
    """
    signed_label = 2 * F.col("label") - 1

    def encode_out_of_fold(fold: int) -> Column:
        labels = F.when(F.col("fold") != fold, signed_label)
        return or_zero(F.sum(labels)) / (F.count(labels) + SMOOTHING_COUNT)

    tokens = labelled.select(
        "label", "fold", F.explode(_context_tokens()).alias("clue")
    )
    return tokens.groupBy("clue").agg(
        F.array(*map(encode_out_of_fold, range(NUM_FOLDS + 1))).alias("leanings")
    )


def _with_features(
    candidates: DataFrame, dictionary: DataFrame, encodings: DataFrame
) -> DataFrame:
    """Add `features`: the value features plus the min and max target encoding per context type."""
    # Safe to collect and broadcast: the training sample bounds the number of context tokens.
    lookup = broadcast_model(
        candidates.sparkSession, dict(zip(*encodings.toArrow().to_pydict().values()))
    )

    def featurize_row(
        value: str, covered_length: int, tokens: list[str], fold: int
    ) -> list[float]:
        features = _compute_value_features(value, covered_length)
        for prefix in CONTEXT_PREFIXES:
            known_tokens = (
                token
                for token in tokens
                if token.startswith(prefix) and token in lookup.value
            )
            scores = [0.0, *(lookup.value[token][fold] for token in known_tokens)]
            features += [min(scores), max(scores)]
        return features

    def featurize_batch(*columns: pa.Array) -> pa.Array:
        return from_matrix(
            np.array(
                [*map(featurize_row, *(col.to_pylist() for col in columns))], float
            )
        )

    features_udf = make_arrow_udf(
        candidates.sparkSession, featurize_batch, "array<double>"
    )
    feature_array = features_udf(
        or_empty("value"), or_zero("covered"), _context_tokens(), "fold"
    )
    coverage = covered_lengths(candidates, dictionary)
    with_coverage = candidates.join(
        coverage, F.xxhash64("value") == F.col("digest"), "left"
    )
    return with_coverage.withColumn("features", array_to_vector(feature_array))


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest with its dictionary (`word` column) and target encodings (`clues`)."""

    forest: RandomForestClassificationModel
    dictionary: DataFrame
    clues: DataFrame

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: DataFrame,
        max_findings: int = 100_000,
        trees: int = 40,
        folder: str | None = None,
    ) -> "SecretScanner":
        """Train on up to `max_findings` rows of `find_candidates` output labelled with `is_secret`.

        Rows with a null label are skipped, and the rest must include both classes. Pass a new
        `folder` to save the scanner and its dictionary for later use with `load`.
        """
        warehouse = Warehouse(findings.sparkSession, folder)
        labelled = findings.select(
            *FINDING, F.col("is_secret").cast("double").alias("label")
        )
        sample = bounded_sample(labelled.dropna(subset="label"), max_findings, *FINDING)
        sample = stored(
            sample.withColumn("fold", F.pmod(F.xxhash64("value"), F.lit(NUM_FOLDS)))
        )
        if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError("the findings must hold both secrets and false positives")
        encodings = warehouse.replace("clues", _target_encode_context(sample))
        training = stored(_with_features(sample, dictionary, encodings))
        training = training.repartition(TRAINING_TASKS, *FINDING).sortWithinPartitions(
            *FINDING
        )
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=10, featureSubsetStrategy="onethird", seed=0
        )
        # A newly fitted model references the session through its training summary, which can break
        # task serialization. Saving and reloading the model drops the summary.
        classifier.fit(training).save(warehouse.path("forest"))
        forest = RandomForestClassificationModel.load(warehouse.path("forest"))
        return cls(
            forest,
            warehouse.replace("dictionary", dictionary) if folder else dictionary,
            encodings,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretScanner":
        """Load a scanner that `fit` saved to `folder`."""
        warehouse = Warehouse(spark, folder)
        forest = RandomForestClassificationModel.load(warehouse.path("forest"))
        return cls(forest, warehouse.read("dictionary"), warehouse.read("clues"))

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Score rows from `find_candidates`, adding the `probability` that each is a secret."""
        inputs = candidates.select(
            F.struct("*").alias("row"), *FINDING, F.lit(NUM_FOLDS).alias("fold")
        )
        featurized = _with_features(inputs, self.dictionary, self.clues)
        probability = vector_to_array("probability")[1]
        scored_row = F.col("row").withField("probability", probability).alias("row")
        return self.forest.transform(featurized).select(scored_row).select("row.*")

    def scan(
        self,
        documents: DataFrame,
        path_column: str = "source",
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Return one row per secret detected with a probability of at least `min_probability`.

        The columns are `doc_id`, `path`, `start`, `length`, `value_sha256` and `probability`; the
        secret itself is not returned. Offsets are zero-based and measured in code points.

        Texts are never truncated, and null or empty texts produce no findings. Ids and paths may
        be null. Duplicate rows are reported separately. Other columns are ignored, and empty input
        returns an empty result.
        """
        scored = self.judge(stored(find_candidates(documents, path_column)))
        return scored.filter(F.col("probability") >= min_probability).select(
            "doc_id",
            "path",
            "start",
            F.length("value").alias("length"),
            F.sha2("value", 256).alias("value_sha256"),
            "probability",
        )
