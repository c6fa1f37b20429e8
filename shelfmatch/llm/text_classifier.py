"""Multi-label text quality classifier that predicts, from the text alone, the probability that it is good.

A logistic regression combines two kinds of features. Surface features describe the text's composition and
repetitiveness. Word features measure how often its word stems occurred in bad training examples.
"""

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from shelfmatch.llm.arrays import SPLITMIX_CONSTANTS

# Byte classes whose relative frequencies are features. Bytes above 127 count as lowercase letters.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "stops": b".?",
    "pauses": b",;:",
    "symbols": b"!#$%&*+<=>@\\^_`{|}~",
}
SURFACE_FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_lines",
    "finished_lines",
    "compressed_size",
)
SHORT_WORD_LENGTH = 3

# Stems are word prefixes of these byte lengths, hashed into a fixed-size table (feature hashing).
STEM_BYTES = (4, 5, 6, 7, 8)
STEM_HASH_BITS = 20
# Pseudocount that shrinks each stem's bad-example rate toward the label's overall rate.
STEM_SMOOTHING = 8
# Word features are the bad-example rates of the words at these ranks, plus the fraction of high-rate words.
TOP_WORD_RANKS = (0, 1, 3, 7)

FEATURE_COUNT = len(SURFACE_FEATURES) + len(TOP_WORD_RANKS) + 1
UNLABELLED, BAD, GOOD = -1, 0, 1

L2_PENALTY = 1.0
NEWTON_ITERATIONS = 50

_BYTE_CLASS_MATRIX = np.array(
    [np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES.values()], float
)
_STEM_MASKS = np.array([256**length - 1 for length in STEM_BYTES], np.uint64)
_PUNCTUATION = string.punctuation.encode()


def _extract_surface_features(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    if not words:
        return [0.0] * len(SURFACE_FEATURES)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        math.log(len(words)),
        math.log(lengths.sum() / len(words)),
        np.count_nonzero(lengths <= SHORT_WORD_LENGTH) / len(words),
        len(counts) / len(words),
        max(counts.values()) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        min(len(zlib.compress(text, 1)) / len(text), 1.0),
    ]


def _hash_stems(text: bytes) -> np.ndarray:
    """Return one row of stem hashes per distinct word."""
    prefixes = np.array(
        list(set(text.lower().translate(None, _PUNCTUATION).split())), "S8"
    ).view("<u8")
    return (
        (prefixes[:, None] & _STEM_MASKS) * np.uint64(SPLITMIX_CONSTANTS[0])
        >> 64 - STEM_HASH_BITS
    ).astype(np.intp)


def count_stems(counts: np.ndarray, texts: pa.Array, targets: np.ndarray) -> None:
    """Accumulate examples into ``counts[label, target, stem]``. ``targets`` has one row per text and one column per label."""
    for text, text_targets in zip(texts, targets):
        stems = _hash_stems(text.as_py())
        for label in np.flatnonzero(text_targets != UNLABELLED):
            counts[label, text_targets[label], stems] += 1


@dataclass(frozen=True)
class Lexicon:
    """Stem ``counts`` from ``count_stems`` over all examples, and the fraction of bad examples per label."""

    counts: np.ndarray
    bad_shares: np.ndarray

    def signals(self, texts: pa.Array, targets: np.ndarray | None = None) -> np.ndarray:
        """Return a ``[text, label, feature]`` array for full texts, excluding each example's own ``targets`` from the counts."""
        features = np.zeros((len(texts), len(self.counts), FEATURE_COUNT))
        targets = (
            np.full(features.shape[:2], UNLABELLED) if targets is None else targets
        )
        for row, text_scalar, text_targets in zip(features, texts, targets):
            text = text_scalar.as_py()
            surface_features, stems = _extract_surface_features(text), _hash_stems(text)
            row[:] = [
                surface_features + self._word_signals(stems, label, target)
                for label, target in enumerate(text_targets)
            ]
        return features

    def _word_signals(self, stems: np.ndarray, label: int, target: int) -> list[float]:
        bad_counts, good_counts = (
            self.counts[label, class_id][stems] - (target == class_id)
            for class_id in (BAD, GOOD)
        )
        prior = self.bad_shares[label]
        bad_rates = (
            (bad_counts + STEM_SMOOTHING * prior)
            / (bad_counts + good_counts + STEM_SMOOTHING)
        ).max(axis=1)
        ranked = np.sort(np.append(bad_rates, [prior] * (max(TOP_WORD_RANKS) + 1)))[
            ::-1
        ]
        return [
            *ranked.take(TOP_WORD_RANKS),
            math.sqrt(np.count_nonzero(bad_rates > 0.5) / max(len(stems), 1)),
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Regression:
    """Logistic regression with separate slopes below and above each feature's mean, so both extremes can be penalized.

    ``base_rate`` is the fraction of good documents in the training data.
    """

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(cls, features: np.ndarray, is_good: np.ndarray) -> "Regression":
        """Fit ridge logistic regression by Newton's method. If either class is missing, the model always predicts 0.5."""
        weights = np.zeros(2 * FEATURE_COUNT + 1)
        if is_good.all() or not is_good.any():
            return cls(np.zeros(FEATURE_COUNT), np.ones(FEATURE_COUNT), weights, 0.5)
        model = cls(
            features.mean(axis=0),
            np.maximum(features.std(axis=0), 1e-3),
            weights,
            float(is_good.mean()),
        )
        design = model._design(features)

        def compute_loss(candidate: np.ndarray) -> float:
            logits = design @ candidate
            return (
                np.logaddexp(0, np.where(is_good, -logits, logits)).sum()
                + L2_PENALTY / 2 * candidate @ candidate
            )

        for _ in range(NEWTON_ITERATIONS):
            probabilities = _sigmoid(design @ weights)
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + L2_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (is_good - probabilities) - L2_PENALTY * weights
            )
            while compute_loss(weights + step) > compute_loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-8:
                break
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good."""
        return _sigmoid((self._design(features) * self.weights).sum(axis=1))

    def _design(self, features: np.ndarray) -> np.ndarray:
        standardized = (features - self.means) / self.spreads
        return np.column_stack(
            [
                np.ones(len(features)),
                np.minimum(standardized, 0),
                np.maximum(standardized, 0),
            ]
        )


@dataclass(frozen=True)
class TextClassifier:
    """A lexicon and one regression per label. Model size is independent of the training set size."""

    lexicon: Lexicon
    regressions: tuple[Regression, ...]

    @classmethod
    def fit(
        cls, lexicon: Lexicon, features: np.ndarray, targets: np.ndarray
    ) -> "TextClassifier":
        examples = zip(features.swapaxes(0, 1), targets.T, targets.T != UNLABELLED)
        return cls(
            lexicon,
            tuple(
                Regression.fit(rows[is_labelled], target[is_labelled] == GOOD)
                for rows, target, is_labelled in examples
            ),
        )

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "TextClassifier":
        regressions = map(
            Regression, *(arrays[field.name] for field in fields(Regression))
        )
        return cls(Lexicon(arrays["counts"], arrays["bad_shares"]), tuple(regressions))

    def as_arrays(self) -> dict[str, np.ndarray]:
        names = (field.name for field in fields(Regression))
        return vars(self.lexicon) | {
            name: np.array([vars(regression)[name] for regression in self.regressions])
            for name in names
        }

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return, for each label, the probability that each text is good."""
        features = self.lexicon.signals(texts)
        return [
            regression.predict(features[:, label])
            for label, regression in enumerate(self.regressions)
        ]
