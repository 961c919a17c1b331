"""Text features for the quality classifier: character and word statistics, and weighted hashed terms."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardcast.llm import batches

SCAN_CHUNK_BYTES = 1 << 20
TERM_BITS = 22
# A word's terms are the full word and its prefixes of these byte lengths, which approximate stemming.
STEM_BYTES = (4, 5, 6, 7, 8)

# Non-ASCII bytes count as lowercase letters; any other unlisted byte counts as a symbol.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
)
N_SHAPE_SIGNALS = len(CHARACTER_CLASSES) + 4
N_TERM_SIGNALS = 3

_CHAR_TO_CLASS = {
    char: class_id for class_id, chars in enumerate(CHARACTER_CLASSES) for char in chars
}
_BYTE_TO_CLASS = np.array(
    [_CHAR_TO_CLASS.get(chr(byte), len(CHARACTER_CLASSES)) for byte in range(128)]
    + [0] * 128,
    np.uint8,
)
_LAST_WORD_CLASS = CHARACTER_CLASSES.index(string.digits)


class Words(NamedTuple):
    """Lowercased words from a batch of texts, each with its ``row`` index, eight-byte prefix and word hash."""

    row: np.ndarray
    head: np.ndarray
    whole: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = batches.flatten_bytes(texts)
        classes = _BYTE_TO_CLASS[data]
        n_classes = len(CHARACTER_CLASSES) + 1
        counts = np.bincount(
            batches.parent_indices(offsets) * n_classes + classes,
            minlength=len(texts) * n_classes,
        )

        in_word = classes <= _LAST_WORD_CLASS
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        start = np.flatnonzero(in_word & ~continues_word[:-1])
        end = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        windows = batches.sliding_uint64_view(
            np.frombuffer(data.tobytes().lower(), np.uint8)
        )
        length = (end - start).astype(np.uint64)
        unused_bits = 64 - 8 * np.minimum(length, 8)
        head = windows[start] >> unused_bits << unused_bits
        tail = windows[np.maximum(end - 8, start)] >> unused_bits
        hashes = batches.mix64(batches.mix64(head + length) + tail)
        return cls(
            batches.parent_indices(np.searchsorted(start, offsets)),
            head,
            hashes,
            counts.reshape(-1, n_classes),
        )

    def terms(self) -> list[np.ndarray]:
        """Return one array per term type, holding each word's hash bucket in ``[0, 2 ** TERM_BITS)``."""
        stems = [batches.mix64(self.head >> (64 - 8 * size)) for size in STEM_BYTES]
        return [
            (batches.mix64(term) >> (64 - TERM_BITS)).view(np.int64)
            for term in (self.whole, *stems)
        ]

    def shape_signals(self) -> np.ndarray:
        """Compute per-text features: character class, consecutive repeat and distinct word ratios, and word length."""
        n_bytes = np.maximum(self.class_counts.sum(axis=1), 1)
        n_words = self._per_text(self.row) + 1
        keys = self.row.astype(np.uint64) << 40 | self.whole >> 24
        n_repeats = self._per_text(self.row[~batches.run_starts(keys)])
        n_distinct = self._per_text(self.row[batches.run_starts(np.sort(keys))])
        ratios = np.column_stack(
            [
                self.class_counts / n_bytes[:, None],
                n_repeats / n_words,
                n_distinct / n_words,
            ]
        )
        return np.column_stack([np.sqrt(ratios), np.log1p(n_bytes / n_words)])

    def term_signals(self, weights: np.ndarray) -> np.ndarray:
        """Compute per-text features from the max, total and mean word weight, for each row of term weights."""
        terms = self.terms()
        n_words = self._per_text(self.row) + 1
        signals = []
        for term_weights in weights:
            word_weights = np.maximum.reduce([term_weights[term] for term in terms])
            nonzero = np.flatnonzero(word_weights)
            max_weight = np.zeros(len(n_words))
            total = self._per_text(self.row[nonzero], word_weights[nonzero])
            np.maximum.at(max_weight, self.row[nonzero], word_weights[nonzero])
            signals += [max_weight, np.log1p(total), np.sqrt(total / n_words)]
        return np.column_stack(signals)

    def _per_text(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(self.class_counts))
