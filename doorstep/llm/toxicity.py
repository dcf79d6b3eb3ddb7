"""A toxicity classifier regularized to reduce bias from identity terms.

The model is a logistic regression on words and their stems. Every labelled text that mentions an
identity group is paired with a copy in which the identity terms are swapped, and any difference
between the two logits is penalized (counterfactual logit pairing; Garg et al. 2019).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    struct,
    xxhash64,
)

from doorstep.arrays import counts_to_offsets, mix64
from doorstep.batches import (
    to_list_array,
    batch_udf,
    limit_arrow_batch_size,
    map_batches,
)
from doorstep.functions.columns import sums
from doorstep.llm.tables import workspace
from doorstep.llm.words import Words, lookup_sorted_hashes, split_batches

# Identity terms by category. Terms in the same tuple can be swapped for each other.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("blind", "deaf", "disabled", "autistic"),
    ("elderly", "young"),
)
_STEM_BYTES = (4, 6)
# Critical value of the G-test at p = 0.01.
_MIN_G_STATISTIC = 6.63
# In a large sample even common words are statistically significant, so also require this lift.
_MIN_LIFT = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    ``sample_rows``, ``terms`` and ``entries`` cap the rows, columns and non-zero entries of the
    feature matrix. ``fairness`` weights the squared logit difference under swapped identity terms
    relative to a text's logistic loss. ``sparsity`` and ``shrinkage`` are the L1 and L2 penalties.
    """

    sample_rows: int = 50_000
    terms: int = 8_000
    entries: int = 4_000_000
    fairness: float = 1.0
    sparsity: float = 0.02
    shrinkage: float = 0.005
    steps: int = 400
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per term. ``terms`` holds sorted term hashes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = _compute_features(_hash_terms(Words.folded(texts)), self.terms)
        return _sigmoid(features.times(self.weights) + self.bias)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from the full ``text``, joined on ``doc_id``.

    Samples up to ``config.sample_rows`` labelled ids, taking those with the lowest hashes. Spark
    counts all terms in the sample and selects the most discriminative; only those features are
    fitted on the driver.

    Null ids and labels are ignored. Texts are deduplicated and count as toxic if any of their labels
    is toxic. Unless both classes are present, no terms are selected and all texts get the same
    score, which is below 0.5 unless the labels are toxic.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.sample_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with workspace(docs.sparkSession) as stage:
        examples = stage(examples.withColumn("seed", xxhash64("text")))
        terms = _select_discriminative_terms(examples, config)
        table = _build_feature_rows(
            examples, terms, _IdentityTermSwapper(config.identity_terms)
        ).toArrow()
    table = table.sort_by("seed")
    features, deltas = (
        _Sparse.from_table(table, name) for name in ("features", "changes")
    )
    weights, bias = _fit_logistic_regression(
        features, deltas, table["toxic"].to_numpy(), len(terms), config
    )
    return ToxicityModel(terms[weights != 0], weights[weights != 0], bias)


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each ``text`` is toxic, based only on that row's full text.

    Keeps every row and requires no shuffle. Null text is scored as empty. An existing ``output_col``
    is overwritten, and other columns pass through. Empty input returns an empty DataFrame.
    """

    @batch_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(output_col, toxicity("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = with_toxicity_score(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


@dataclass(frozen=True)
class _HashedTerms:
    """The hashes of each word and its stems (one column per word), and each text's word count."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class _Sparse:
    """A sparse matrix in coordinate (COO) format with ``height`` rows and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def summing(cls, rows, columns, values, n_rows: int) -> "_Sparse":
        keys, inverse = np.unique(rows << 32 | columns, return_inverse=True)
        totals = np.bincount(inverse, values, len(keys)).astype(float)
        keys = keys[totals != 0]
        totals = totals[totals != 0]
        return cls(keys >> 32, keys & 0xFFFFFFFF, totals, n_rows)

    @classmethod
    def from_table(cls, table: pa.Table, column_name: str) -> "_Sparse":
        lists = table[column_name].combine_chunks()
        columns, values = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(lists.value_parent_indices().to_numpy(), columns, values, len(table))

    def to_lists(self) -> pa.Array:
        fields = self.columns.astype(np.int32), self.values.astype(np.float32)
        entries = pa.StructArray.from_arrays(fields, ["term", "value"])
        return to_list_array(np.bincount(self.rows, minlength=self.height), entries)

    def minus(self, other: "_Sparse") -> "_Sparse":
        rows = np.append(self.rows, other.rows)
        columns = np.append(self.columns, other.columns)
        return self.summing(
            rows, columns, np.append(self.values, -other.values), self.height
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


class _IdentityTermSwapper:
    """Replaces each identity term with another from its category, consistently within a text."""

    def __init__(self, categories: Sequence[Sequence[str]]):
        categories = [category for category in categories if len(category) > 1]
        words = Words.folded(
            pa.array(
                [term for category in categories for term in category], pa.string()
            )
        )
        if (words.counts != 1).any():
            raise ValueError("Each identity term must be a single word.")
        sizes = np.array([len(category) for category in categories], int)
        self._hashes = _hash_terms(words).hashes
        self._order = np.argsort(self._hashes[0])
        self._firsts = np.repeat(counts_to_offsets(sizes)[:-1], sizes)
        self._sizes = np.repeat(sizes, sizes)

    def swap(self, terms: _HashedTerms, seeds: np.ndarray) -> _HashedTerms:
        positions, sorted_idx = lookup_sorted_hashes(
            self._hashes[0, self._order], terms.hashes[0]
        )
        identity_idx = self._order[sorted_idx]
        category_start = self._firsts[identity_idx]
        category_size = self._sizes[identity_idx]
        shift = 1 + seeds[terms.owners[positions]] % (category_size - 1)
        swapped = terms.hashes.copy()
        swapped[:, positions] = self._hashes[
            :, category_start + (identity_idx - category_start + shift) % category_size
        ]
        return _HashedTerms(swapped, terms.counts)


def _hash_terms(words: Words) -> _HashedTerms:
    stems = (mix64(words.hashes(size) + np.uint64(size)) for size in _STEM_BYTES)
    return _HashedTerms(np.stack([words.hashes(), *stems]), words.counts)


def _compute_features(terms: _HashedTerms, vocabulary: np.ndarray) -> _Sparse:
    """Compute log-scaled, length-normalized term frequencies for the vocabulary terms.

    Beyond a few sentences, values shrink with the square root of the text length, so an isolated
    word does not flag a long document while sustained abuse still does.
    """
    positions, columns = lookup_sorted_hashes(vocabulary, terms.hashes.ravel())
    rows = np.tile(terms.owners, len(terms.hashes))[positions]
    counts = _Sparse.summing(rows, columns, None, len(terms.counts))
    values = np.log2(1 + counts.values) / np.sqrt(1 + terms.counts[counts.rows] / 100)
    return _Sparse(counts.rows, counts.columns, values, counts.height)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in the toxic and clean texts of each batch."""
    for batch in split_batches(batches, size=2 << 20):
        terms = _hash_terms(Words.folded(batch["text"]))
        unique_terms, columns = np.unique(terms.hashes.ravel(), return_inverse=True)
        term_doc_keys = np.sort(
            columns << 32 | np.tile(terms.owners, len(terms.hashes))
        )
        term_doc_keys = term_doc_keys[np.diff(term_doc_keys, prepend=-1) != 0]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            term_doc_keys & 0xFFFFFFFF
        ]
        counts = (
            np.bincount(term_doc_keys[mask] >> 32, None, len(unique_terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            [unique_terms.view(np.int64), *counts], ["term", "toxic", "clean"]
        )


def _select_discriminative_terms(
    examples: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Select the top terms by G statistic among those much more frequent in toxic texts."""
    n_toxic, n_total = examples.agg(count_if("toxic"), count("*")).first()
    if not 0 < n_toxic < n_total:
        return np.empty(0, np.uint64)
    counts = map_batches(
        examples, _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").agg(*sums("toxic", "clean"))
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = n_toxic / n_total
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / ((toxic + clean) * expected_rate))
        for observed, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    has_min_lift = toxic * (1 - toxic_rate) >= _MIN_LIFT * clean * toxic_rate
    top_terms = counts.filter(has_min_lift & (g_statistic > _MIN_G_STATISTIC)).orderBy(
        g_statistic.desc(), "term"
    )
    top_terms = top_terms.limit(config.terms).select("term", toxic + clean).collect()
    terms, doc_frequencies = np.array(top_terms, np.int64).reshape(-1, 2).T
    return np.sort(terms[np.cumsum(doc_frequencies) <= config.entries].view(np.uint64))


def _build_feature_rows(
    examples: DataFrame, vocabulary: np.ndarray, swapper: _IdentityTermSwapper
) -> DataFrame:
    """Compute each example's ``features``, and their ``changes`` when identity terms are swapped."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = _hash_terms(Words.folded(batch["text"]))
            features = _compute_features(terms, vocabulary)
            counterfactual = swapper.swap(terms, batch["seed"].to_numpy())
            deltas = features.minus(_compute_features(counterfactual, vocabulary))
            columns = [
                batch["seed"],
                batch["toxic"],
                features.to_lists(),
                deltas.to_lists(),
            ]
            yield pa.record_batch(columns, ["seed", "toxic", "features", "changes"])

    sparse_vector_type = "array<struct<term: int, value: float>>"
    schema = f"seed bigint, toxic boolean, features {sparse_vector_type}, changes {sparse_vector_type}"
    return map_batches(examples, featurize, schema)


def _fit_logistic_regression(
    features: _Sparse,
    deltas: _Sparse,
    is_toxic: np.ndarray,
    n_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit with full-batch proximal AdaGrad. The last parameter is the unregularized bias."""
    params = np.append(
        np.zeros(n_features), np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1))
    )
    squared_gradient_sum = np.full(n_features + 1, 1e-8)
    for _ in range(config.steps if n_features else 0):
        weights = params[:-1]
        errors = _sigmoid(features.times(weights) + params[-1]) - is_toxic
        fairness_gradient = (
            2
            * config.fairness
            * deltas.transposed_times(deltas.times(weights), n_features)
        )
        gradient = features.transposed_times(errors, n_features) + fairness_gradient
        gradient = np.append(gradient + config.shrinkage * weights, errors.sum())
        squared_gradient_sum += gradient**2
        learning_rates = 2 / np.sqrt(squared_gradient_sum)
        params -= learning_rates * gradient
        l1_threshold = config.sparsity * learning_rates[:-1]
        params[:-1] -= np.clip(params[:-1], -l1_threshold, l1_threshold)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
