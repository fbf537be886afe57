"""A toxicity classifier trained with counterfactual logit pairing to reduce identity term bias.

The model is a logistic regression over word and word-prefix features. Each labelled text containing
identity terms is paired with a counterfactual that substitutes other terms of the same category,
and the squared difference of their logits is added to the loss (Garg et al., "Counterfactual
fairness in text classification through robustness", 2019).

Weights are sparse and non-negative, so a slur cannot be outweighed by harmless words around it.
Features with strong evidence of toxicity get full weight regardless of text length. Weak features
(hints) are length-normalized, since a long non-toxic text accumulates many of them by chance.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import (
    list_array,
    releasing_memory,
    splitmix64,
    slice_by_text_bytes,
)
from dockpulse.llm.corpus import null_to_empty, select_texts
from dockpulse.llm.optimize import minimize

TOXIC_SCORE = 0.5

# Identity terms grouped by category. Terms within a group are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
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
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "turkish",
        "german",
        "french",
        "spanish",
    ),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_STEM_MARK = "-"
# A prefix is counted once per distinct word that starts with it, up to this limit.
_WORDS_PER_STEM = 3
# Log-likelihood ratio thresholds for weak and strong evidence that a feature is toxic.
_HINT, _PROOF = 3, 10
# Weak features get full weight in texts with up to this many distinct words.
_HINT_WORDS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_rows`` caps the labelled sample, which is selected by id hash, and ``max_features`` caps
    the model size. ``sparsity`` is the L1 penalty, and ``ridge`` is the L2 penalty, which spreads
    weight across co-occurring words. ``fairness`` is the weight of a counterfactual pair's squared
    logit gap relative to one row's loss.
    """

    max_rows: int = 40_000
    max_features: int = 2_000
    sparsity: float = 0.2
    ridge: float = 0.05
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class ToxicityModel(NamedTuple):
    """Logistic regression ``bias`` and feature ``weights``. ``hints`` holds the weak features."""

    bias: float
    weights: dict[str, float]
    hints: frozenset[str] = frozenset()


class _Incidence(NamedTuple):
    """A sparse document-term matrix in coordinate format. ``terms`` indexes into ``names``."""

    rows: np.ndarray
    terms: np.ndarray
    names: pa.Array

    @staticmethod
    def of(
        rows: np.ndarray, terms: np.ndarray, names: pa.Array, max_freq: int = 1
    ) -> "_Incidence":
        """Build a matrix from (row, term) pairs, sorted and kept up to ``max_freq`` times each."""
        pairs = np.sort(rows.astype(np.int64) << 32 | terms)
        pairs = pairs[pairs != np.append(np.full(max_freq, -1), pairs)[: len(pairs)]]
        return _Incidence(pairs >> 32, pairs & 0xFFFFFFFF, names)

    def replaced(
        self, replacements: pa.ListArray, known: pa.Array | None, max_freq: int = 1
    ) -> "_Incidence":
        """Map each term to its ``replacements``, keeping only those in ``known`` if provided."""
        flat = replacements.flatten()
        names = flat.drop_null().unique() if known is None else known
        term_ids = pc.index_in(flat, names)
        parents = (
            replacements.value_parent_indices().filter(term_ids.is_valid()).to_numpy()
        )
        lookup = list_array(
            term_ids.drop_null(), np.bincount(parents, minlength=len(self.names))
        )
        mapped_terms = lookup.take(self.terms)
        rows = np.repeat(self.rows, mapped_terms.value_lengths().to_numpy())
        return _Incidence.of(rows, mapped_terms.flatten().to_numpy(), names, max_freq)

    def by_row(self, n_rows: int) -> pa.ListArray:
        return list_array(
            self.terms.astype(np.int32), np.bincount(self.rows, minlength=n_rows)
        )


def _tokenize(texts: pa.Array) -> _Incidence:
    """Split texts into lowercase alphanumeric words, parsing each distinct chunk only once."""
    chunks = pc.ascii_split_whitespace(texts)
    encoded = chunks.flatten().dictionary_encode()
    rows = chunks.value_parent_indices().to_numpy()
    words = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+")
    vocabulary = words.flatten().unique()
    chunk_matrix = _Incidence.of(rows, encoded.indices.to_numpy(), encoded.dictionary)
    return chunk_matrix.replaced(words, vocabulary.filter(pc.not_equal(vocabulary, "")))


def _extract_features(words: _Incidence, known: pa.Array | None = None) -> _Incidence:
    """Extract word and prefix features. Prefixes capture inflections and compounds.

    If no ``known`` vocabulary is provided, all features are returned, deduplicated per text.
    """
    lengths = pc.utf8_length(words.names)
    forms = [words.names]
    for length in _STEM_LENGTHS:
        stem = pc.utf8_slice_codeunits(words.names, 0, length)
        marked_stem = pc.binary_join_element_wise(stem, _STEM_MARK, "")
        forms.append(pc.if_else(pc.greater(lengths, length), marked_stem, None))
    by_word = np.arange(len(forms) * len(lengths)).reshape(len(forms), -1).T.ravel()
    features = list_array(
        pa.concat_arrays(forms).take(by_word), np.full(len(lengths), len(forms))
    )
    return words.replaced(features, known, 1 if known is None else _WORDS_PER_STEM)


def _swap_identity_terms(
    words: _Incidence, groups: Sequence[Sequence[str]], seeds: np.ndarray
) -> _Incidence:
    """Build counterfactuals by replacing each identity term with another from the same group."""
    identity_terms = [term for group in groups for term in group]
    names = pa.concat_arrays(
        [pa.array(identity_terms, pa.string()), words.names]
    ).unique()
    terms = pc.index_in(words.names, names).to_numpy()[words.terms]
    row_hashes = (splitmix64(seeds.view(np.uint64)) >> 33).astype(np.int64)
    identity_positions = np.flatnonzero(terms < len(set(identity_terms)))
    term_to_id = {
        name: i for i, name in enumerate(names[: len(identity_terms)].to_pylist())
    }
    substitutes = {
        term_to_id[term]: [term_to_id[other] for other in group if other != term]
        for group in groups
        for term in group
    }
    for position in identity_positions:
        choices = substitutes[terms[position]] or [terms[position]]
        terms[position] = choices[row_hashes[words.rows[position]] % len(choices)]
    return _Incidence.of(words.rows, terms, names)


@releasing_memory
def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        features = _extract_features(_tokenize(batch["text"]))
        toxic_terms = features.terms[batch["toxic"].to_numpy()[features.rows] == 1]
        count = partial(np.bincount, minlength=len(features.names))
        yield pa.record_batch(
            {
                "feature": features.names,
                "texts": count(features.terms),
                "toxic": count(toxic_terms),
            }
        )


def _select_features(labelled: DataFrame, toxic_rate: float, limit: int) -> pa.Table:
    """Select the features most associated with toxicity, ranked by log-likelihood ratio (LLR)."""
    counts = (
        labelled.mapInArrow(_count_features, "feature string, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    llr = F.expr(
        f"toxic * ln(toxic / texts / {toxic_rate}D)"
        f" + zeroifnull((texts - toxic) * ln((1 - toxic / texts) / {1 - toxic_rate}D))"
    )
    is_significant = (F.col("toxic") > toxic_rate * F.col("texts")) & (llr >= _HINT)
    ranked = counts.filter(is_significant).orderBy(llr.desc(), "feature")
    return (
        ranked.limit(limit).select("feature", (llr < _PROOF).alias("is_hint")).toArrow()
    )


@releasing_memory
def _build_examples(
    batches: Iterable[pa.RecordBatch], known: pa.Array, groups: Sequence[Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Yield training examples with the features of each text and its counterfactual."""
    for batch in slice_by_text_bytes(batches):
        words = _tokenize(batch["text"])
        swapped = _swap_identity_terms(words, groups, batch["seed"].to_numpy())
        yield pa.record_batch(
            {
                "seed": batch["seed"],
                "toxic": batch["toxic"],
                "n_words": np.bincount(words.rows, minlength=len(batch)),
                "actual": _extract_features(words, known).by_row(len(batch)),
                "swapped": _extract_features(swapped, known).by_row(len(batch)),
            }
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _feature_scales(is_weak: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.where(is_weak, _HINT_WORDS / np.maximum(n_words, _HINT_WORDS), 1)


def _fit_classifier(
    examples: pa.Table, features: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    vocab = features["feature"]
    is_weak = features["is_hint"].to_numpy()
    labels = examples["toxic"].to_numpy()
    n_words = examples["n_words"].to_numpy()

    def to_sparse_matrix(column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        term_lists = examples[column].combine_chunks()
        rows = term_lists.value_parent_indices().to_numpy()
        terms = term_lists.flatten().to_numpy()
        return rows, terms, _feature_scales(is_weak[terms], n_words[rows])

    def matvec(matrix: tuple, weights: np.ndarray) -> np.ndarray:
        rows, terms, scales = matrix
        return np.bincount(rows, weights[terms] * scales, len(examples))

    def rmatvec(matrix: tuple, values: np.ndarray) -> np.ndarray:
        rows, terms, scales = matrix
        return np.bincount(terms, values[rows] * scales, len(vocab))

    actual = to_sparse_matrix("actual")
    swapped = to_sparse_matrix("swapped")

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = parameters[0], parameters[1:]
        logits = bias + matvec(actual, weights)
        gaps = bias + matvec(swapped, weights) - logits
        errors = _sigmoid(logits) - labels
        gap_grad = 2 * config.fairness * gaps
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + config.fairness * gaps @ gaps
        weight_grad = rmatvec(actual, errors - gap_grad) + rmatvec(swapped, gap_grad)
        gradient = np.append(
            errors.sum(), weight_grad + config.sparsity + config.ridge * weights
        )
        return loss + weights @ (config.sparsity + config.ridge * weights / 2), gradient

    lower_bounds = np.append(-np.inf, np.zeros(len(vocab)))
    bias, *weights = minimize(
        objective, np.zeros(len(lower_bounds)), lower_bounds
    ).tolist()
    active = {
        feature: weight
        for feature, weight in zip(vocab.to_pylist(), weights)
        if weight > 0
    }
    return ToxicityModel(
        bias, active, frozenset(vocab.filter(is_weak).to_pylist() & active.keys())
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels with no matching document are ignored. An id with conflicting labels is
    treated as toxic, and examples are deduplicated by text and label. If the sample has no toxic
    rows, the model scores everything as non-toxic.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sample = (
        labels_by_doc.agg(
            F.max(F.col("toxic").cast("int") == 1).cast("int").alias("toxic")
        )
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_rows)
        .toArrow()
    )
    n_toxic = pc.sum(sample["toxic"], min_count=0).as_py()
    if not n_toxic:
        return ToxicityModel(-float(np.log(len(sample) + 2)), {})

    sampled_labels = F.broadcast(documents.sparkSession.createDataFrame(sample))
    labelled = select_texts(documents).join(sampled_labels, "doc_id")
    labelled = labelled.select("text", "toxic", F.xxhash64("text").alias("seed"))
    features = _select_features(
        labelled, n_toxic / (len(sample) + 1), config.max_features
    )
    vocab = features["feature"].combine_chunks()
    examples = labelled.mapInArrow(
        partial(_build_examples, known=vocab, groups=config.identity_terms),
        "seed long, toxic int, n_words long, actual array<int>, swapped array<int>",
    )
    deduplicated = examples.dropDuplicates(["seed", "toxic"]).orderBy("seed", "toxic")
    return _fit_classifier(
        deduplicated.limit(config.max_rows).toArrow(), features, config
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability that each row's full ``text`` is toxic.

    Only ``text`` is used. Null or empty text scores the same as text with no model features.
    """
    vocab = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))
    is_weak = np.array([feature in model.hints for feature in model.weights], bool)

    def score_texts(texts: pa.Array) -> pa.Array:
        logits = [np.zeros(0)]
        for batch in slice_by_text_bytes([pa.record_batch({"text": texts})]):
            words = _tokenize(batch["text"])
            rows, terms, _ = _extract_features(words, vocab)
            scales = _feature_scales(is_weak[terms], np.bincount(words.rows)[rows])
            logits.append(
                model.bias + np.bincount(rows, weights[terms] * scales, len(batch))
            )
        return pa.array(_sigmoid(np.concatenate(logits)))

    @releasing_memory
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(score_texts, batches)

    return documents.withColumn(
        column, F.arrow_udf(score_batches, "double")(null_to_empty("text"))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving the input columns."""
    nested = documents.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(nested, model).filter(F.col("score") < threshold).select("row.*")
    )
