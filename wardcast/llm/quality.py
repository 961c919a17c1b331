"""Score document quality by co-training (Blum and Mitchell, 1998) on two views with disjoint features.

The *content* view uses the characters and words of the full text. The *metadata* view uses only the document's
source, language, length and line length. Both are first trained on the labelled documents. In each round, both
score all unlabelled documents, and each view's high-confidence predictions become pseudo-labels for the other.
Finally, both are calibrated on held-out labels and their log-odds are combined.

Each flaw type has its own pair of classifiers. All classifiers share a single scan of the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    exp,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardcast.llm import batches
from wardcast.llm.columns import document_key, pack_row, unpack_row
from wardcast.llm.lexicon import CONTENT, FOLDS, METADATA, VIEWS, Lexicon, fit_lexicons
from wardcast.llm.simhash import shingle_hashes
from wardcast.operators.joins import union_all
from wardcast.runtime import broadcast_if_small, checkpoint, checkpoint_as_parquet

# Hold out one fold for calibration and train on the rest.
CALIBRATION_FOLD, *TRAINING_FOLDS = range(FOLDS)
PSEUDO_LABEL_WEIGHT = 0.2


class LinearClassifier(NamedTuple):
    """A linear model that predicts the log-odds of a flaw from the signals at ``positions``."""

    positions: list[int]
    weights: np.ndarray
    intercept: float

    def of(self, signals: np.ndarray) -> np.ndarray:
        return signals[:, self.positions] @ self.weights + self.intercept

    def column(self) -> Column:
        terms = (
            f"{float(weight)!r}D * signals[{position}]"
            for position, weight in zip(self.positions, self.weights)
        )
        return expr(" + ".join([*terms, f"{float(self.intercept)!r}D"]))


class Examples(NamedTuple):
    """A signal matrix and binary labels, with one row per document."""

    signals: np.ndarray
    flawed: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Calibrated classifiers and their pseudo-label counts by (flaw, view), plus each flaw's prior log-odds."""

    lexicon: Lexicon
    views: Mapping[tuple[str, str], LinearClassifier]
    priors: Mapping[str, float]
    n_pseudo_labels: Mapping[tuple[str, str], int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<flaw>`` per flaw, ``score`` (the probability of no flaws) and ``keep`` (``score >= threshold``).

        Each row is scored independently on its full text, so ids may be null or duplicated and no shuffle is needed.
        Null or empty text scores 0. Null metadata is treated as a regular value. Input columns with the same names
        as the output columns are overwritten.
        """
        probabilities = {
            f"p_{flaw}": 1
            / (1 + exp(prior - sum(self.views[flaw, view].column() for view in VIEWS)))
            for flaw, prior in self.priors.items()
        }
        score = when(col("row.text") != "", 1.0).otherwise(0.0)
        for probability in probabilities.values():
            score *= 1 - probability
        packed_docs = docs.select(pack_row(), self.lexicon.signals())
        return unpack_row(
            packed_docs, {**probabilities, "score": score, "keep": score >= threshold}
        )

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the input rows, unchanged, that score at least ``threshold``."""
        packed_docs = docs.select("text", *self.lexicon.fields, pack_row())
        return unpack_row(self.score(packed_docs, threshold).filter("keep"), {})


def fit_quality(
    docs: DataFrame,
    flaws: DataFrame,
    fields: Sequence[str] = ("source", "lang"),
    rounds: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
    pseudo_labels: int = 2_000,
) -> QualityModel:
    """Co-train a model on ``docs``. ``flaws`` has ``doc_id`` and one boolean column per flaw, null where unknown.

    The classifiers are fitted on a hash-based sample of at most ``max_labelled`` labelled documents, with
    near-duplicates removed. In round r, each view scores all unlabelled documents and pseudo-labels at most
    r * ``pseudo_labels`` of those that meet the ``confidence`` threshold. ``fields`` lists the metadata columns.

    An id with conflicting labels is treated as flawed. A flaw with no positive examples is never predicted, so all
    texts are kept when there are no labels.
    """
    names = [name for name in flaws.columns if name != "doc_id"]
    labels = flaws.groupBy("doc_id").agg(
        array(*[F.max(flaws[name].cast("double")) for name in names]).alias("flaws")
    )
    docs = docs.select("doc_id", "text", *fields)
    sample = checkpoint(_labelled_sample(docs, labels, max_labelled))
    lexicons = fit_lexicons(sample, len(names), fields)
    lexicon = lexicons.pop(None)
    # Use out-of-fold (OOF) lexicons to avoid target leakage, so labelled documents are treated like unseen ones.
    oof_table = union_all(
        sample.filter(col("label.fold") == fold).select(
            "label.*", oof_lexicon.signals()
        )
        for fold, oof_lexicon in lexicons.items()
    ).toArrow()
    signals = _column_to_matrix(oof_table, "signals", lexicon.n_signals)
    targets = _column_to_matrix(oof_table, "flaws", len(names))
    unlabelled = checkpoint(docs.select("doc_id", lexicon.signals())).join(
        labels, "doc_id", "left_anti"
    )
    unlabelled = checkpoint_as_parquet(unlabelled, "signals")

    def get_examples(flaw: str, folds: Sequence[int]) -> Examples:
        flawed = targets[:, names.index(flaw)]
        mask = np.isin(oof_table["fold"].to_numpy(), folds) & ~np.isnan(flawed)
        return Examples(signals[mask], flawed[mask])

    def fit_classifier(
        flaw: str, view: str, pseudo_labelled: Examples | None = None
    ) -> LinearClassifier:
        model = _fit_view(
            lexicon.positions(names.index(flaw), view),
            get_examples(flaw, TRAINING_FOLDS),
            pseudo_labelled,
        )
        return _calibrate(model, get_examples(flaw, [CALIBRATION_FOLD]))

    views, pseudo_examples = {
        key: fit_classifier(*key) for key in product(names, VIEWS)
    }, {}
    for round_no in range(1, rounds + 1):
        pseudo_examples = _exchange_pseudo_labels(
            unlabelled, views, confidence, round_no * pseudo_labels, lexicon.n_signals
        )
        views = {
            key: fit_classifier(*key, examples)
            for key, examples in pseudo_examples.items()
        }
    priors = {
        flaw: _fit_view([], get_examples(flaw, range(FOLDS))).intercept
        for flaw in names
    }
    return QualityModel(
        lexicon,
        views,
        priors,
        {key: len(examples.flawed) for key, examples in pseudo_examples.items()},
    )


def _column_to_matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    return (
        batches.flatten_lists(table[column].combine_chunks())[0]
        .astype(np.float64)
        .reshape(-1, width)
    )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample documents with their ``label``, deduplicating by minimum shingle hash to drop most near-duplicates."""
    keyed_docs = docs.select(document_key().alias("document"), pack_row()).filter(
        "row.text != ''"
    )
    sampled_labels = (
        keyed_docs.select("document", "document.doc_id")
        .join(labels, "doc_id")
        .select("document", "flaws")
    )
    sampled_labels = (
        sampled_labels.distinct().orderBy(xxhash64("document")).limit(max_labelled)
    )
    is_first = row_number().over(Window.partitionBy("family").orderBy("document")) == 1
    sample = (
        keyed_docs.join(
            broadcast_if_small(checkpoint(sampled_labels), max_labelled), "document"
        )
        .withColumn("family", array_min(shingle_hashes(col("row.text"), 5)))
        .withColumn("first", is_first)
        .filter("first")
    )
    return unpack_row(
        sample, {"label": struct("flaws", pmod(F.hash("family"), FOLDS).alias("fold"))}
    )


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    views: Mapping[tuple[str, str], LinearClassifier],
    confidence: float,
    limit: int,
    n_signals: int,
) -> dict[tuple[str, str], Examples]:
    """For each view, collect the other view's confident predictions, sampled by hash to preserve their distribution."""
    min_logit = log(confidence / (1 - confidence))
    samples = []
    for i, (flaw, student_view) in enumerate(views):
        logit = views[flaw, METADATA if student_view == CONTENT else CONTENT].column()
        sample = (
            unlabelled.filter(F.abs(logit) >= min_logit)
            .orderBy(xxhash64("doc_id", "signals"))
            .limit(limit)
        )
        samples.append(
            sample.withColumns({"pupil": lit(i), "flawed": (logit > 0).cast("double")})
        )
    table = union_all(samples).toArrow()
    signals = _column_to_matrix(table, "signals", n_signals)
    flawed = table["flawed"].to_numpy()
    student_ids = table["pupil"].to_numpy()
    return {
        key: Examples(signals[student_ids == i], flawed[student_ids == i])
        for i, key in enumerate(views)
    }


def _fit_view(
    positions: list[int], labelled: Examples, pseudo_labelled: Examples | None = None
) -> LinearClassifier:
    if not labelled.flawed.any():
        return LinearClassifier(
            positions, np.zeros(len(positions)), -log(len(labelled.flawed) + 1_000)
        )
    signals, flawed = (
        map(np.concatenate, zip(labelled, pseudo_labelled))
        if pseudo_labelled
        else labelled
    )
    sample_weight = np.where(
        np.arange(len(flawed)) < len(labelled.flawed), 1.0, PSEUDO_LABEL_WEIGHT
    )
    mean = signals[:, positions].mean(axis=0)
    scale = np.maximum(signals[:, positions].std(axis=0), 0.01)
    weights, intercept = _fit_logistic(
        (signals[:, positions] - mean) / scale, flawed, sample_weight, 0.0
    )
    return LinearClassifier(
        positions, weights / scale, intercept - weights / scale @ mean
    )


def _calibrate(model: LinearClassifier, held_out: Examples) -> LinearClassifier:
    """Apply Platt scaling, regularised to stay close to the original model when there are few examples."""
    logits = model.of(held_out.signals)
    (slope_delta,), bias = _fit_logistic(
        logits[:, None] / 4, held_out.flawed, np.ones(len(logits)), logits
    )
    slope = max(1 + slope_delta / 4, 0.0)
    return LinearClassifier(
        model.positions, slope * model.weights, slope * model.intercept + bias
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    offset: np.ndarray | float,
) -> tuple[np.ndarray, float]:
    """Fit logistic weights and intercept under a standard normal prior, using Newton's method with step halving."""
    design = np.column_stack([features, np.ones(len(features))])

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights + offset
        return (
            sample_weight @ (np.logaddexp(0, logits) - labels * logits)
            + weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = (1 + np.tanh((design @ weights + offset) / 2)) / 2
        hessian = (
            design.T * (sample_weight * probabilities * (1 - probabilities))
        ) @ design + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (sample_weight * (labels - probabilities)) - weights
        )
        while (
            compute_loss(weights + step) > compute_loss(weights)
            and np.abs(step).max() > 1e-7
        ):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], weights[-1]
