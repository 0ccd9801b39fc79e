"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Symbol ids are assigned by descending frequency and split into classes of consecutive ids. A
symbol's probability is P(class) * P(symbol | class), so the cost of a prediction is roughly the
square root of the vocabulary size. Hidden states have one row per text. The update gate, reset gate
and candidate state are stacked along a leading axis of size three.
"""

from itertools import pairwise

import numpy as np

from ledgersift.llm.arrays import RaggedArray, concat_ranges, run_offsets
from ledgersift.llm.neural import Adam, Weights, init_weight_matrix

# Backpropagation is truncated to this many steps; the hidden state persists to the end of the text.
WINDOW_STEPS = 16
MAX_LANES = 512
MIN_UPDATES_PER_STREAM = 48
# Number of hidden states scored or classified per block, sized to fit in the CPU cache.
SCORING_SLAB = 16_384
CLASS_BLOCK_SIZE = 2_048
# States lie in [-1, 1], so these bounds on weight L1 norm and bias keep exp(logit) from overflowing.
MAX_SWAY, MAX_BIAS = 48, 32


class RecurrentModel:
    """Predicts each symbol from all preceding ones. Every text must end with the ``end`` symbol."""

    def __init__(
        self, counts: np.ndarray, end: int, size: int = 16, n_classes: int = 32
    ) -> None:
        """Initialize as a unigram model of ``counts``, which must be positive and descending.

        The hidden ``size`` must be even.
        """
        sqrt_counts = np.sqrt(counts)
        self.bounds = run_offsets(
            (
                n_classes * (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum()
            ).astype(int)
        )
        class_counts = np.add.reduceat(counts, self.bounds[:-1])
        self.class_of = RaggedArray(counts, self.bounds).owners().astype(np.int16)
        self.end, self.size = end, size
        rng = np.random.default_rng(0)
        # Initialize the update gate biases for memory timescales from one step to about a hundred.
        gate_bias = np.zeros((3, 1, size), np.float32)
        gate_bias[0] = np.linspace(0, 4.5, size)
        self.weights: Weights = {
            "embedding": init_weight_matrix(rng, len(counts), size),
            "input": init_weight_matrix(rng, 3 * size, size).reshape(3, size, size),
            "recurrent": init_weight_matrix(rng, 3 * size, size).reshape(3, size, size),
            "gate_bias": gate_bias,
            "class": _init_softmax_layer(class_counts / counts.sum(), size),
            "symbol": _init_softmax_layer(counts / class_counts[self.class_of], size),
        }

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return the total log-likelihood (natural log) of each text.

        Texts are processed as one batch sorted by descending length, which shrinks as they end.
        """
        order = np.argsort(-texts.lengths, kind="stable")
        n_active = len(texts) - np.cumsum(np.bincount(texts.lengths))[:-1]
        state = np.zeros((len(texts), self.size), np.float32)
        input_table = self._drive_table()
        inputs = np.roll(texts.values, 1)
        totals = np.zeros(len(texts))
        for start, stop in pairwise(run_offsets(np.cumsum(n_active) // SCORING_SLAB)):
            batch_sizes = n_active[start:stop]
            text_ids = order[concat_ranges(0, batch_sizes)]
            positions = texts.offsets[text_ids] + np.repeat(
                np.arange(start, stop), batch_sizes
            )
            symbols = inputs[positions].astype(np.intp)
            states = np.empty((len(positions), self.size), input_table.dtype)
            for batch_size, end in zip(
                batch_sizes.tolist(), np.cumsum(batch_sizes).tolist()
            ):
                input_proj = input_table.take(symbols[end - batch_size : end], 1)
                prev_state = state[:batch_size]
                state = states[end - batch_size : end]
                self._step(input_proj, prev_state, state)
            log_probs = self._log_chances(states, texts.values[positions])
            totals += np.bincount(text_ids, log_probs, len(texts))
        return totals

    def train(self, stream: np.ndarray, optimizer: Adam, rate: float) -> None:
        """Train on concatenated texts, truncating backpropagation through time to ``WINDOW_STEPS``.

        The stream is split into parallel lanes that form the batch, wrapping around to fill the
        last one. Smaller batches give noisier gradients, so they use a lower learning rate.
        """
        n_lanes = min(
            max(len(stream) // (WINDOW_STEPS * MIN_UPDATES_PER_STREAM), 1), MAX_LANES
        )
        shape = (n_lanes, -(-len(stream) // (n_lanes * WINDOW_STEPS)), WINDOW_STEPS)
        inputs, targets = (
            np.resize(symbols, shape) for symbols in (np.roll(stream, 1), stream)
        )
        state = np.zeros((n_lanes, self.size), np.float32)
        max_weight = MAX_SWAY / self.size
        for window in range(shape[1]):
            gradients, state = self.gradients(
                inputs[:, window].T, targets[:, window].T, state
            )
            optimizer.step(gradients, rate * (n_lanes / MAX_LANES) ** 0.5)
            for layer in (self.weights["class"], self.weights["symbol"]):
                layer[:, :-1].clip(-max_weight, max_weight, out=layer[:, :-1])
                layer[:, -1].clip(-MAX_BIAS, MAX_BIAS, out=layer[:, -1])

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the mean loss gradients and final hidden state for a ``(steps, lanes)`` window."""
        size = self.size
        weights = self.weights
        input_table = self._drive_table()
        states = np.empty((*inputs.shape, size), input_table.dtype)
        step_cache = []
        for symbols, next_state in zip(inputs.astype(np.intp, order="C"), states):
            prev_state = state.copy()
            new_text_lanes = np.flatnonzero(symbols == self.end)
            prev_state[new_text_lanes] = 0
            gates = input_table.take(symbols, 1)
            step_cache.append(
                (
                    symbols,
                    new_text_lanes,
                    prev_state,
                    gates,
                    self._step(gates, prev_state, next_state),
                )
            )
            state = next_state

        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        grad_states = self._output_gradients(
            states.reshape(-1, size), targets.ravel(), gradients
        )
        # Scatter-add cost is per element, so view each pair of floats as one complex number.
        table_indices = np.arange(input_table[0].size // 2).reshape(-1, size // 2)
        grad_table = np.zeros(
            (3, table_indices.size), np.result_type(input_table, np.complex64)
        )
        recurrent_transposed = weights["recurrent"].mT.copy()
        grad_prev_state = 0
        for grad_state in grad_states.reshape(states.shape)[::-1]:
            (
                symbols,
                new_text_lanes,
                prev_state,
                (update, reset, candidate),
                gated_hidden,
            ) = step_cache.pop()
            grad_state += grad_prev_state
            grad_prev_state = grad_state * update
            grad_gates = np.empty((3, *prev_state.shape), grad_state.dtype)
            grad_candidate = grad_state - grad_prev_state
            np.multiply(
                grad_candidate * update, prev_state - candidate, out=grad_gates[0]
            )
            np.multiply(grad_candidate, 1 - candidate * candidate, out=grad_gates[2])
            grad_hidden_proj = grad_gates[2] * reset
            np.multiply(
                grad_gates[2] - grad_hidden_proj, gated_hidden, out=grad_gates[1]
            )
            scatter_indices = table_indices.take(symbols, 0).ravel()
            for total, grad_gate in zip(grad_table, grad_gates):
                np.add.at(total, scatter_indices, grad_gate.ravel().view(total.dtype))
            grad_gates[2] = grad_hidden_proj
            gradients["recurrent"] += prev_state.T @ grad_gates
            for grad_from_gate in grad_gates @ recurrent_transposed:
                grad_prev_state += grad_from_gate
            grad_prev_state[new_text_lanes] = 0

        grad_table = grad_table.view(input_table.dtype).reshape(input_table.shape)
        gradients["embedding"] = (grad_table @ weights["input"].mT).sum(0)
        gradients["input"] = weights["embedding"].T @ grad_table
        gradients["gate_bias"] = grad_table.sum(1, keepdims=True)
        return {name: values / inputs.size for name, values in gradients.items()}, state

    def _drive_table(self) -> np.ndarray:
        """Precompute each symbol's input projection for the gates and the candidate state."""
        return (
            self.weights["embedding"] @ self.weights["input"]
            + self.weights["gate_bias"]
        )

    def _step(
        self, input_proj: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Run one GRU step from the hidden state ``before``, writing the next state to ``after``.

        Overwrites ``input_proj`` with the gate activations and the candidate state. Returns the
        reset-gated hidden projection, which the backward pass needs.
        """
        hidden_proj = before @ self.weights["recurrent"]
        gates = input_proj[:2]
        candidate = input_proj[2]
        gates += hidden_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        gated_hidden = gates[1] * hidden_proj[2]
        candidate += gated_hidden
        np.tanh(candidate, out=candidate)
        np.subtract(before, candidate, out=after)
        after *= gates[0]
        after += candidate
        return gated_hidden

    def _log_chances(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log probability of each target given its row of ``states``."""
        inverse_order, features, softmaxes = self._by_class(states, targets)
        log_probs = np.zeros(len(targets), states.dtype)
        for layer, rows, batch, target_indices in softmaxes:
            logits = self.weights[layer][rows] @ features[batch].T
            log_probs[batch] += logits.take(target_indices)
            log_probs[batch] -= np.log(np.exp(logits, out=logits).sum(0))
        return log_probs[inverse_order]

    def _output_gradients(
        self, states: np.ndarray, targets: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        """Add both softmax layers' gradients to ``gradients`` and return those of ``states``."""
        inverse_order, features, softmaxes = self._by_class(states, targets)
        grad_states = np.zeros_like(states)
        for layer, rows, batch, target_indices in softmaxes:
            weights = self.weights[layer][rows]
            grad_logits = weights @ features[batch].T
            np.exp(grad_logits, out=grad_logits)
            grad_logits /= grad_logits.sum(0)
            grad_logits.ravel()[target_indices] -= 1
            gradients[layer][rows] += grad_logits @ features[batch]
            grad_states[batch] += grad_logits.T @ weights[:, :-1]
        return grad_states.take(inverse_order, 0)

    def _by_class(self, states: np.ndarray, targets: np.ndarray) -> tuple:
        """Sort the states by target class and append a column of ones for the bias.

        Returns the inverse permutation, the sorted features, and one tuple per softmax to evaluate:
        its layer name, weight rows, slice of states, and the flat indices of the target logits.
        """
        classes = self.class_of[targets]
        order = np.argsort(classes, kind="stable")
        classes, targets, inverse_order = (
            classes[order],
            targets[order],
            np.empty_like(order),
        )
        inverse_order[order] = np.arange(len(targets))
        features = np.ones((len(targets), self.size + 1), states.dtype)
        features[:, :-1] = states.take(order, 0)
        blocks = [
            ("class", slice(None), start, classes[start : start + CLASS_BLOCK_SIZE])
            for start in range(0, len(targets), CLASS_BLOCK_SIZE)
        ]
        for start, stop in pairwise(run_offsets(classes).tolist()):
            low, high = self.bounds[classes[start] :][:2].tolist()
            if high - low > 1:
                blocks.append(
                    ("symbol", slice(low, high), start, targets[start:stop] - low)
                )
        softmaxes = [
            (layer, rows, slice(start, start + len(labels)), _flat_indices(labels))
            for layer, rows, start, labels in blocks
        ]
        return inverse_order, features, softmaxes


def _flat_indices(rows: np.ndarray) -> np.ndarray:
    """Return the row-major flat index of element ``(rows[j], j)`` for each column ``j``."""
    return rows.astype(np.intp) * len(rows) + np.arange(len(rows))


def _init_softmax_layer(shares: np.ndarray, size: int) -> np.ndarray:
    """Return zero weights with a final bias column that yields the probabilities in ``shares``."""
    return np.pad(np.log(shares, dtype=np.float32)[:, None], ((0, 0), (size, 0)))
