"""A support vector machine for sentence classification with a subsequence string kernel (Lodhi et al., 2002).

Two words are similar if they share character subsequences, which may have gaps. The similarity of two sentences is the
sum over all their word pairs. The kernel is approximated with a few landmark words (the Nyström method), so a
sentence's margin is a bias plus one contribution per distinct word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from branchvoice.llm.arrays import positions_within_runs, find_runs
from branchvoice.llm.memo import WordCache

SUBSEQUENCE_LENGTH = 3
CODE_POINT_BITS = 21
WORDS_PER_BATCH = 256
SENTENCES_PER_BATCH = 1024
MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SubsequenceKernel:
    """A gap-weighted subsequence kernel over words.

    Each skipped character multiplies a subsequence's weight by ``decay``, and subsequences that skip more than
    ``max_gaps`` are pruned. The normalised kernel is raised to ``degree`` so that many weak similarities do not add up
    to a strong one.
    """

    decay: float = 0.9
    max_gaps: int = 2
    degree: int = 3

    def spectra(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse unit vectors for batches of equal-length words, as (word indices, rows, subsequence codes, weights)."""
        lengths = pc.utf8_length(words).to_numpy()
        for length in np.unique(lengths).tolist():
            positions = self._picks(length + 2)
            weights = self.decay ** (
                positions[:, -1] - positions[:, 0] - SUBSEQUENCE_LENGTH + 1
            )
            same_length_indices = np.flatnonzero(lengths == length)
            for start in range(0, len(same_length_indices), WORDS_PER_BATCH):
                word_indices = same_length_indices[start : start + WORDS_PER_BATCH]
                padded = (
                    " "
                    + "  ".join(words.take(word_indices).to_numpy(zero_copy_only=False))
                    + " "
                )
                code_points = (
                    np.frombuffer(padded.encode("utf-32-le"), "<u4")
                    .astype(np.int64)
                    .reshape(len(word_indices), -1)
                )
                codes = sum(
                    code_points[:, position] << (CODE_POINT_BITS * i)
                    for i, position in enumerate(positions.T)
                )
                yield word_indices, *_l2_normalise_rows(codes, weights)

    def _picks(self, length: int) -> np.ndarray:
        offsets = [
            (0, *rest)
            for rest in combinations(
                range(1, SUBSEQUENCE_LENGTH + self.max_gaps), SUBSEQUENCE_LENGTH - 1
            )
        ]
        positions = (np.arange(length)[:, None, None] + np.array(offsets)).reshape(
            -1, SUBSEQUENCE_LENGTH
        )
        return positions[positions[:, -1] < length]


class LandmarkIndex:
    """An inverted index from subsequences to the landmark words that contain them."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel = kernel
        self.words = pa.array(words, pa.string())
        batches = [
            (word_indices[row], code, weight)
            for word_indices, row, code, weight in kernel.spectra(self.words)
        ]
        landmark_indices, codes, weights = map(np.concatenate, zip(*batches))
        order = np.argsort(codes, kind="stable")
        self._owners = landmark_indices[order]
        self._weights = weights[order]
        self._codes, self._firsts, self._counts = np.unique(
            codes[order], return_index=True, return_counts=True
        )

    def project(self, words: pa.Array, projection: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix between the non-empty ``words`` and the landmarks by ``projection``."""
        result = np.empty((len(words), *projection.shape[1:]), projection.dtype)
        num_landmarks = len(self.words)
        for word_indices, row, code, weight in self.kernel.spectra(words):
            entry = np.searchsorted(self._codes, code).clip(max=len(self._codes) - 1)
            counts = np.where(self._codes[entry] == code, self._counts[entry], 0)
            posting = np.repeat(self._firsts[entry], counts) + positions_within_runs(
                counts
            )
            flat_index = np.repeat(row * num_landmarks, counts) + self._owners[posting]
            dot_products = np.bincount(
                flat_index,
                np.repeat(weight, counts) * self._weights[posting],
                len(word_indices) * num_landmarks,
            )
            similarity = dot_products.reshape(-1, num_landmarks).astype(
                projection.dtype
            )
            result[word_indices] = (
                reduce(np.multiply, [similarity] * self.kernel.degree) @ projection
            )
        return result


@dataclass(frozen=True)
class SentenceSvm:
    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        sentences: pa.ListArray,
        is_positive: np.ndarray,
        landmarks: LandmarkIndex,
        cost: float,
    ) -> "SentenceSvm":
        """Fit the model on non-empty word lists. ``cost`` trades off the squared hinge loss against margin width."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            landmarks.project(landmarks.words, np.eye(len(landmarks.words)))
        )
        whitening = (
            eigenvectors[:, eigenvalues > 1e-6]
            / np.sqrt(eigenvalues[eigenvalues > 1e-6])
        ).astype(np.float32)
        features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
        for start in range(0, len(sentences), SENTENCES_PER_BATCH):
            batch = sentences.slice(start, SENTENCES_PER_BATCH)
            words = batch.flatten().dictionary_encode()
            projected = landmarks.project(words.dictionary, whitening)[
                words.indices.to_numpy()
            ]
            features[start : start + len(batch), :-1] = _sum_per_sentence(
                batch, _zero_repeated_words(batch, projected)
            )
        coef = _minimise_squared_hinge(
            features, np.where(is_positive, 1, -1).astype(np.float32), cost
        )
        return cls(landmarks, whitening @ coef[:-1], float(coef[-1]))

    def margins(self, sentences: pa.ListArray) -> np.ndarray:
        return _sum_per_sentence(sentences, self.shares(sentences)) + self.bias

    def shares(self, sentences: pa.ListArray) -> np.ndarray:
        """Return each word's contribution to its sentence's margin."""
        return _zero_repeated_words(
            sentences, self._word_shares(sentences.flatten()).to_numpy().copy()
        )

    @cached_property
    def _word_shares(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(self.landmarks.project(words, self.weights))
        )


def _l2_normalise_rows(
    codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(codes, axis=1)
    row = np.repeat(np.arange(len(codes)), codes.shape[1])
    code = np.take_along_axis(codes, order, axis=1).ravel()
    run_starts, _ = find_runs(row, code)
    row = row[run_starts]
    weight = np.add.reduceat(weights[order].ravel(), run_starts)
    return (
        row,
        code[run_starts],
        weight / np.sqrt(np.bincount(row, weight * weight))[row],
    )


def _zero_repeated_words(sentences: pa.ListArray, projected: np.ndarray) -> np.ndarray:
    """Zero the per-word entries of ``projected`` for duplicate words within a sentence, in place, and return it."""
    word_ids = sentences.flatten().dictionary_encode().indices.to_numpy()
    offsets = sentences.offsets.to_numpy()
    for start in range(0, len(sentences), SENTENCES_PER_BATCH):
        batch_offsets = offsets[start : start + SENTENCES_PER_BATCH + 1] - offsets[0]
        keys = (
            np.repeat(np.arange(len(batch_offsets) - 1) << 32, np.diff(batch_offsets))
            | word_ids[batch_offsets[0] : batch_offsets[-1]]
        )
        order = np.argsort(keys)
        projected[batch_offsets[0] + order[1:][np.diff(keys[order]) == 0]] = 0
    return projected


def _sum_per_sentence(sentences: pa.ListArray, word_values: np.ndarray) -> np.ndarray:
    offsets = sentences.offsets.to_numpy()
    return np.add.reduceat(word_values, offsets[:-1] - offsets[0])


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise the regularised squared hinge loss with Newton's method in the primal (Keerthi and DeCoste, 2005).

    Each step solves a ridge regression on the samples that violate the margin.
    """

    def loss(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + cost * np.square(np.maximum(0, 1 - labels * (features @ coef))).sum()
        )

    coef = np.zeros(features.shape[1], np.float32)
    for _ in range(MAX_NEWTON_STEPS):
        violators = np.flatnonzero(labels * (features @ coef) < 1)
        hessian = np.eye(len(coef)) / cost
        rhs = np.zeros(len(coef))
        for batch_indices in np.array_split(
            violators, 1 + len(violators) // SENTENCES_PER_BATCH
        ):
            rows = features[batch_indices].astype(np.float64)
            hessian += rows.T @ rows
            rhs += labels[batch_indices] @ rows
        step = np.linalg.solve(hessian, rhs).astype(np.float32) - coef
        next_coef = min((coef + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(next_coef) >= loss(coef) * (1 - 1e-5):
            break
        coef = next_coef
    return coef
