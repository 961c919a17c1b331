"""Learn which terms and metadata values predict each flaw from labelled documents, and extract document signals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    replace,
    xxhash64,
)

from wardcast.llm import batches
from wardcast.llm.columns import text_or_empty
from wardcast.llm.text_signals import (
    N_SHAPE_SIGNALS,
    N_TERM_SIGNALS,
    SCAN_CHUNK_BYTES,
    TERM_BITS,
    Words,
)

CONTENT, METADATA = VIEWS = ("content", "metadata")
FOLDS = 5
# A term is predictive if it appears in enough flawed documents and the lower confidence bound of its
# flawed-to-clean frequency ratio exceeds the minimum.
MIN_TERM_DOCUMENTS, MIN_TERM_RATIO = 5, 4.0
# Pseudo-count, in documents, used to smooth the flaw rate of a metadata value.
METADATA_SMOOTHING = 20.0
# Document length and mean line length are treated as additional metadata fields.
N_SIZE_FIELDS = 2


@dataclass(frozen=True)
class Lexicon:
    """Weights of predictive ``terms`` and log-odds contributions of metadata ``values``, with one row per flaw."""

    fields: tuple[str, ...]
    terms: np.ndarray
    term_weights: np.ndarray
    values: np.ndarray
    value_weights: np.ndarray

    @property
    def n_signals(self) -> int:
        return self.positions(len(self.term_weights) - 1, METADATA)[-1] + 1

    def positions(self, flaw_idx: int, view: str) -> list[int]:
        """Return the indices into a document's signal array for the given flaw and view."""
        if view == CONTENT:
            start = N_SHAPE_SIGNALS + flaw_idx * N_TERM_SIGNALS
            return [*range(N_SHAPE_SIGNALS), *range(start, start + N_TERM_SIGNALS)]
        n_values = len(self.fields) + N_SIZE_FIELDS
        start = (
            N_SHAPE_SIGNALS
            + len(self.term_weights) * N_TERM_SIGNALS
            + flaw_idx * n_values
        )
        return list(range(start, start + n_values))

    def signals(self) -> Column:
        """Return an array column with each document's signals for all flaws and both views."""

        def compute_signals(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            signals = np.hstack(
                [self._content(texts), *self._outside(metadata)]
            ).astype(np.float32)
            return batches.to_list_array(
                signals.ravel(), np.arange(len(texts) + 1) * self.n_signals
            )

        return arrow_udf(compute_signals, "array<float>")(
            "text", _hash_metadata(self.fields)
        ).alias("signals")

    def _content(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros((len(self.term_weights), 1 << TERM_BITS), np.uint8)
        weights[:, self.terms] = self.term_weights
        word_chunks = (
            Words.of(texts[chunk])
            for chunk in batches.iter_chunk_slices(texts, SCAN_CHUNK_BYTES)
        )
        return np.vstack(
            [
                np.hstack([words.shape_signals(), words.term_signals(weights)])
                for words in word_chunks
            ]
        )

    def _outside(self, metadata: pa.ListArray) -> list[np.ndarray]:
        value_idx = (
            pc.index_in(metadata.flatten(), pa.array(self.values))
            .fill_null(len(self.values))
            .to_numpy()
        )
        return [
            np.append(weights, 0.0)[value_idx].reshape(len(metadata), -1)
            for weights in self.value_weights
        ]


def fit_lexicons(
    sample: DataFrame, n_flaws: int, fields: Sequence[str]
) -> dict[int | None, Lexicon]:
    """Fit one lexicon on the full bounded sample (keyed by None) and one out-of-fold lexicon per fold.

    The sample's ``label`` struct has a ``fold`` and an array of ``flaws``, each 1, 0 or null. Counts are aggregated
    once and reused for every lexicon.
    """
    batches.limit_batch_bytes(sample.sparkSession)
    df = sample.select(
        explode(_hash_metadata(fields)).alias("key"), "label.*", lit(1).alias("n")
    )
    value_counts = _DocumentCounts.of(df, n_flaws, min_flawed=0)
    df = sample.select(
        "text", "label", xxhash64(col("label").cast("string")).alias("kind")
    )
    df = df.mapInArrow(
        _count_terms,
        f"key long, label {df.schema['label'].dataType.simpleString()}, n long",
    )
    term_counts = _DocumentCounts.of(
        df.select("key", "label.*", "n").repartition("key"), n_flaws, MIN_TERM_DOCUMENTS
    )

    def build_lexicon(held_out_fold: int | None) -> Lexicon:
        flawed, clean = value_counts.outside(held_out_fold)
        n_flawed, n_clean = (
            counts.sum(axis=0) / (len(fields) + N_SIZE_FIELDS) + 1
            for counts in (flawed, clean)
        )
        smoothing = METADATA_SMOOTHING / (n_flawed + n_clean)
        log_odds = np.log(
            (flawed / n_flawed + smoothing) / (clean / n_clean + smoothing)
        )

        flawed, clean = term_counts.outside(held_out_fold)
        log_ratio = np.log((flawed + 1) / n_flawed / ((clean + 1) / n_clean))
        lower_bound = log_ratio - np.sqrt(1 / (flawed + 1) + 1 / (clean + 1))
        margin = (lower_bound - np.log(MIN_TERM_RATIO)).clip(0) * (
            flawed >= MIN_TERM_DOCUMENTS
        )
        # Square the margin so a few strong terms outweigh many weak ones. Quantise in steps of 1/8 to fit in a byte.
        weights = (8 * margin**2).clip(0, 255).astype(np.uint8)
        selected = weights.any(axis=1)
        return Lexicon(
            tuple(fields),
            term_counts.keys[selected],
            weights[selected].T,
            value_counts.keys,
            log_odds.T,
        )

    return {
        held_out_fold: build_lexicon(held_out_fold)
        for held_out_fold in (None, *range(FOLDS))
    }


class _DocumentCounts(NamedTuple):
    """Document counts indexed by key, class (flawed, then clean), fold and flaw."""

    keys: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, n_flaws: int, min_flawed: int) -> _DocumentCounts:
        cells = product((1, 0), range(FOLDS), range(n_flaws))
        sums = [
            f"int(sum(if(fold = {fold} AND flaws[{flaw}] = {value}, n, 0)))"
            for value, fold, flaw in cells
        ]
        counts = df.groupBy("key").agg(
            array(*map(expr, sums)).alias("documents"),
            expr("sum(if(array_max(flaws) = 1, n, 0)) AS n_flawed"),
        )
        table = counts.filter(col("n_flawed") >= min_flawed).toArrow()
        doc_counts = batches.flatten_lists(table["documents"].combine_chunks())[0]
        return cls(table["key"].to_numpy(), doc_counts.reshape(-1, 2, FOLDS, n_flaws))

    def outside(self, held_out_fold: int | None) -> np.ndarray:
        """Return the flawed and clean document counts by key and flaw, excluding ``held_out_fold``."""
        return (
            self.documents[:, :, np.arange(FOLDS) != held_out_fold]
            .sum(axis=2)
            .swapaxes(0, 1)
        )


def _count_terms(labelled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each (term, label) pair within each chunk."""
    for batch in labelled:
        batch = batch.sort_by("kind")
        for chunk in batches.iter_chunk_slices(batch["text"], 4 * SCAN_CHUNK_BYTES):
            words, label_offsets = Words.of(batch["text"][chunk]), batches.run_offsets(
                batch["kind"][chunk].to_numpy()
            )
            doc_terms = np.sort(
                np.concatenate(
                    [words.row << TERM_BITS | term for term in words.terms()]
                )
            )
            rows, terms = np.divmod(
                doc_terms[batches.run_starts(doc_terms)], 1 << TERM_BITS
            )
            keys, counts = np.unique(
                batches.parent_indices(label_offsets)[rows] << TERM_BITS | terms,
                return_counts=True,
            )
            labels = batch["label"][chunk].take(label_offsets[keys >> TERM_BITS])
            yield pa.record_batch(
                {"key": keys % (1 << TERM_BITS), "label": labels, "n": counts}
            )


def _hash_metadata(fields: Sequence[str]) -> Column:
    length = octet_length(text_or_empty()) + 1
    n_lines = length - octet_length(replace(text_or_empty(), lit("\n")))
    values = [*map(col, fields), floor(log2(length)), floor(log2(length / n_lines))]
    return array(*[xxhash64(lit(i), value) for i, value in enumerate(values)])
