"""A convolutional sequence classifier based on Y. Kim (2014).

Each position has several feature ids whose embeddings are summed. Filters of several widths are
convolved over the positions, followed by max pooling, or k-max pooling with k = ``n_peaks``
(Kalchbrenner et al., 2014). A softmax layer maps the pooled features to class probabilities.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgersift.llm.arrays import RaggedArray, run_offsets
from ledgersift.llm.neural import Adam, Weights, init_weight_matrix, softmax, sum_by_row

# Padding lets filters extend past the end of a sequence and gives empty sequences a score.
PAD_ID = 0
# Number of positions convolved per block, regardless of sequence length.
SLAB = 4096


class ConvNet:
    """A 1D CNN whose input is a ``RaggedArray`` with one row of feature ids per position."""

    def __init__(
        self,
        embedding: np.ndarray,
        widths: Sequence[int],
        n_filters: int,
        n_classes: int,
        n_peaks: int = 1,
    ) -> None:
        """Initialize ``n_filters`` random filters per width and uniform class probabilities."""
        rng = np.random.default_rng(0)
        self.widths = tuple(widths)
        self.n_filters = n_filters
        self.n_peaks = n_peaks
        n_features = len(widths) * n_filters
        embedding_dim = embedding.shape[1]
        self.weights: Weights = {
            "embedding": embedding,
            **{
                f"filters{w}": init_weight_matrix(rng, n_filters, w * embedding_dim)
                for w in widths
            },
            "filter_bias": np.zeros(n_features, np.float32),
            "output": np.zeros((n_classes, n_peaks * n_features), np.float32),
            "output_bias": np.zeros(n_classes, np.float32),
        }

    def probabilities(self, sequences: RaggedArray) -> np.ndarray:
        """Return a row of class probabilities for each sequence."""
        ids, segment_ids = self._laid_out(sequences)
        if self.n_peaks == 1:
            return self._classify(self._maxima(ids, segment_ids, len(sequences)))[1]
        return self._classify(self._peaks(ids, segment_ids, len(sequences))[0])[1]

    def fit(
        self,
        sequences: RaggedArray,
        labels: np.ndarray,
        n_steps: int,
        batch_size: int,
        rate: float,
        embedding_rate: float,
    ) -> None:
        """Train with class-balanced sampling and learning rates that decay linearly to zero."""
        rng = np.random.default_rng(0)
        optimizer = Adam(self.weights)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels), (n_steps, batch_size), p=sample_weights / sample_weights.sum()
        )
        for step, batch in enumerate(batches):
            gradients, rows, row_gradients = self.gradients(
                sequences.take(batch), labels[batch]
            )
            decay = 1 - step / n_steps
            optimizer.step(gradients, rate * decay)
            self.weights["embedding"][rows] -= embedding_rate * decay * row_gradients

    def gradients(
        self, sequences: RaggedArray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Return mean cross-entropy gradients, with the embedding's as sparse rows and values."""
        ids, segment_ids = self._laid_out(sequences)
        pooled, positions = self._peaks(ids, segment_ids, len(sequences))
        features, grad_logits = self._classify(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        positions = positions.reshape(-1, positions.shape[2])
        grad_pooled = ((grad_logits @ self.weights["output"]) * (features > 0)).reshape(
            positions.shape
        )
        gradients = {
            "output": grad_logits.T @ features,
            "output_bias": grad_logits.sum(0),
            "filter_bias": grad_pooled.sum(0),
        }
        embedding = self.weights["embedding"]
        used_ids = []
        grad_vectors = []
        for i, width in enumerate(self.widths):
            channels = slice(i * self.n_filters, (i + 1) * self.n_filters)
            window_ids = ids[positions[:, channels, None] + np.arange(width)]
            inputs = (
                embedding[window_ids].sum(3).reshape(len(positions), self.n_filters, -1)
            )
            gradients[f"filters{width}"] = (
                grad_pooled[:, channels, None] * inputs
            ).sum(0)
            grad_inputs = (
                grad_pooled[:, channels, None] * self.weights[f"filters{width}"]
            )
            used_ids.append(window_ids.ravel())
            grad_vectors.append(
                grad_inputs.reshape(-1, embedding.shape[1]).repeat(ids.shape[1], 0)
            )
        rows, inverse = np.unique(np.concatenate(used_ids), return_inverse=True)
        return (
            gradients,
            rows,
            sum_by_row(inverse, np.concatenate(grad_vectors), len(rows)),
        )

    def _laid_out(self, sequences: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Pad each sequence and return the feature ids and segment id of every position.

        The first pad belongs to its sequence; the rest belong to a dummy segment.
        """
        n_sequences = len(sequences)
        n_pads = max(self.widths)
        ids = np.insert(
            sequences.values, sequences.offsets[1:].repeat(n_pads), PAD_ID, axis=0
        )
        segment_ids = np.column_stack(
            [np.arange(n_sequences), np.full(n_sequences, n_sequences)]
        )
        lengths = np.column_stack(
            [sequences.lengths + 1, np.full(n_sequences, n_pads - 1)]
        )
        return ids, np.repeat(segment_ids.ravel().astype(np.int32), lengths.ravel())

    def _responses(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's start position and convolution outputs, with one row per filter."""
        embedding = self.weights["embedding"]
        max_width = max(self.widths)
        dim = embedding.shape[1]
        for start in range(0, len(ids) - max_width + 1, SLAB):
            first, *rest = ids[start : start + SLAB + max_width - 1].T
            vectors = sum(
                (embedding.take(column, 0) for column in rest), embedding.take(first, 0)
            )
            windows = sliding_window_view(vectors.ravel(), max_width * dim)[
                ::dim
            ].copy()
            responses = np.empty(
                (len(self.widths), self.n_filters, len(windows)), vectors.dtype
            )
            for width, out in zip(self.widths, responses):
                np.matmul(
                    self.weights[f"filters{width}"], windows[:, : width * dim].T, out
                )
            yield start, responses.reshape(-1, len(windows))

    def _maxima(
        self, ids: np.ndarray, segment_ids: np.ndarray, n_sequences: int
    ) -> np.ndarray:
        """Max-pool each filter's responses per sequence, vectorized across sequences."""
        pooled = self._unpooled(n_sequences)
        for start, responses in self._responses(ids):
            offsets = run_offsets(segment_ids[start : start + responses.shape[1]])[:-1]
            rows = segment_ids[start + offsets]
            maxima = np.maximum.reduceat(responses, offsets, 1).T
            pooled[rows, 0] = np.maximum(pooled[rows, 0], maxima)
        return pooled[:-1]

    def _peaks(
        self, ids: np.ndarray, segment_ids: np.ndarray, n_sequences: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k responses and their positions, indexed by sequence, rank and filter."""
        pooled = self._unpooled(n_sequences)
        positions = np.zeros(pooled.shape, np.int64)
        filters = np.arange(pooled.shape[2])
        for start, responses in self._responses(ids):
            for low, high in pairwise(
                run_offsets(segment_ids[start : start + responses.shape[1]])
            ):
                if (segment := segment_ids[start + low]) == n_sequences:
                    continue
                candidates = np.hstack([responses[:, low:high], pooled[segment].T])
                top_k = np.empty_like(positions[segment])
                for rank in range(self.n_peaks):
                    top_k[rank] = candidates.argmax(1)
                    pooled[segment, rank] = candidates[filters, top_k[rank]]
                    candidates[filters, top_k[rank]] = -np.inf
                prev_positions = positions[
                    segment, np.maximum(top_k - (high - low), 0), filters
                ]
                positions[segment] = np.where(
                    top_k < high - low, start + low + top_k, prev_positions
                )
        return pooled[:-1], positions[:-1]

    def _unpooled(self, n_sequences: int) -> np.ndarray:
        bias = self.weights["filter_bias"]
        return np.full((n_sequences + 1, self.n_peaks, len(bias)), -np.inf, bias.dtype)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0).reshape(
            len(pooled), -1
        )
        logits = features @ self.weights["output"].T + self.weights["output_bias"]
        return features, softmax(logits, axis=1)
