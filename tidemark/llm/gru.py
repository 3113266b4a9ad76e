"""A GRU language model with a class-factored softmax, implemented in NumPy.

The cell follows Cho et al. (2014). The output layer predicts a class and then the symbol within it
(Goodman, 2001), so the cost per step is about twice the square root of the vocabulary size.

Sequences are packed into parallel batch slots (lanes). Symbols have shape ``(step, lane)`` and
hidden states have shape ``(unit, lane)``. The hidden state carries over between windows and is
reset after every ``END``, so no context leaks from one sequence into the next.
"""

import heapq
from collections.abc import Iterable
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

END = 0
PADDING = -1

_SCORING_BATCH_SIZE = 512
_SCORING_WINDOW_SYMBOLS = 2**14


class Weights(NamedTuple):
    """Named views into a flat parameter vector. The last column of an output matrix is its bias."""

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    symbol_output: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass activations for one window, cached for the backward pass."""

    embedded: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class Network:
    """The GRU architecture. Parameters live in a separate flat vector to simplify averaging."""

    def __init__(self, frequencies: np.ndarray, units: int):
        """Split symbols into contiguous classes of roughly equal total square-root frequency."""
        self.frequencies, self.units = frequencies, units
        sqrt_freqs = np.sqrt(frequencies)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs)
            / sqrt_freqs.sum()
            * np.sqrt(len(sqrt_freqs) / 2)
        )
        _, starts, classes = np.unique(
            bins.astype(int), return_index=True, return_inverse=True
        )
        self.class_of = classes.astype(np.uint16)
        self.class_bounds = [*starts.tolist(), len(sqrt_freqs)]
        self.shapes = Weights(
            embedding=(len(sqrt_freqs), units),
            input_gates=(3 * units, units),
            state_gates=(3 * units, units),
            gate_bias=(3 * units, 1),
            class_output=(len(starts), units + 1),
            symbol_output=(len(sqrt_freqs), units + 1),
        )
        self.size = sum(map(prod, self.shapes))

    def view(self, parameters: np.ndarray) -> Weights:
        parts = np.split(parameters, np.cumsum(list(map(prod, self.shapes))))
        return Weights(*map(np.reshape, parts, self.shapes))

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Initialise to the unigram distribution, with update gates spanning several timescales."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(self.size, np.float32)
        weights = self.view(parameters)
        weights.embedding[:] = rng.normal(0, 0.3, weights.embedding.shape)
        weights.input_gates[:] = rng.normal(
            0, self.units**-0.5, weights.input_gates.shape
        )
        weights.gate_bias[: self.units, 0] = np.linspace(-1, 3, self.units)
        class_frequencies = np.bincount(self.class_of, self.frequencies)
        weights.class_output[:, -1] = np.log(
            class_frequencies / class_frequencies.sum()
        )
        weights.symbol_output[:, -1] = np.log(
            self.frequencies / class_frequencies[self.class_of]
        )
        return parameters

    def log_likelihoods(
        self, parameters: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each sequence concatenated in ``symbols``."""
        weights = self.view(parameters)
        targets, sequence_indices = _pack_sequences(symbols, lengths)
        inputs = _shift_right(targets)
        state = np.zeros((self.units, targets.shape[1]), parameters.dtype)
        log_probs = np.empty(targets.shape, parameters.dtype)
        window_size = _SCORING_WINDOW_SYMBOLS // targets.shape[1]
        for start in range(0, len(targets), window_size):
            steps = slice(start, start + window_size)
            states = self._unroll(weights, inputs[steps], state).states
            log_probs[steps], state = (
                self._predict(weights, states, targets[steps])[0],
                states[-1],
            )
        return np.array(
            [log_probs[index].sum(dtype=np.float64) for index in sequence_indices]
        )

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the truncated BPTT gradient of a window's summed loss, and its final state."""
        weights = self.view(parameters)
        grads = np.zeros_like(parameters)
        cache = self._unroll(weights, inputs, state)
        _, d_states = self._predict(weights, cache.states, targets, self.view(grads))
        self._backpropagate(weights, inputs, cache, d_states, self.view(grads))
        return grads, cache.states[-1]

    def _unroll(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        units = self.units
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.input_gates @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        state_mask = (inputs != END).astype(state.dtype)
        prev_states, candidate_proj, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, step_gates in enumerate(gates):
            prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
            state_proj = weights.state_gates @ prev_state
            candidate_proj[step] = state_proj[2 * units :]
            update_reset = step_gates[: 2 * units]
            candidate = step_gates[2 * units :]
            update_reset += state_proj[: 2 * units]
            _sigmoid(update_reset)
            candidate += update_reset[units:] * candidate_proj[step]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                update_reset[:units] * (prev_state - candidate),
                out=states[step],
            )
        return _ForwardCache(embedded, prev_states, candidate_proj, gates, states)

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities.

        If ``grads`` is given, also fill its output-layer gradients and return the state gradients.
        """
        augmented = np.ones((*targets.shape, self.units + 1), states.dtype)
        augmented[..., :-1] = states.transpose(0, 2, 1)
        order = np.flatnonzero(targets != PADDING)
        order = order[np.argsort(self.class_of[targets.take(order)], kind="stable")]
        symbols = targets.take(order)
        classes = self.class_of[symbols]
        features = augmented.reshape(targets.size, -1).take(order, 0)

        d_class_output = grads.class_output if grads else None
        log_probs, d_features = _softmax(
            weights.class_output, features, classes, d_class_output
        )
        offsets = np.searchsorted(classes, np.arange(len(self.class_bounds))).tolist()
        for (start, end), (low, high) in zip(
            pairwise(offsets), pairwise(self.class_bounds)
        ):
            if start < end:
                rows = slice(start, end)
                d_output = grads and grads.symbol_output[low:high]
                in_class_log_probs, d_in_class_features = _softmax(
                    weights.symbol_output[low:high],
                    features[rows],
                    symbols[rows] - low,
                    d_output,
                )
                log_probs[rows] += in_class_log_probs
                if grads:
                    d_features[rows] += d_in_class_features

        target_log_probs = np.zeros(targets.shape, states.dtype)
        target_log_probs.put(order, log_probs)
        if not grads:
            return target_log_probs, None
        d_augmented = np.zeros((targets.size, self.units + 1), states.dtype)
        d_augmented[order] = d_features
        return (
            target_log_probs,
            d_augmented.reshape(augmented.shape)[..., :-1].transpose(0, 2, 1).copy(),
        )

    def _backpropagate(
        self,
        weights: Weights,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        grads: Weights,
    ) -> None:
        units = self.units
        embedded, prev_states, candidate_proj, gates, _ = cache
        d_gates, d_state_proj = np.empty((2, *gates.shape), gates.dtype)
        state_mask = (inputs != END).astype(gates.dtype)
        d_recurrent = np.zeros_like(d_states[0])
        for step in reversed(range(len(inputs))):
            update, reset, candidate = gates[step].reshape(3, units, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, units, -1)
            d_state = d_states[step] + d_recurrent
            d_skip = d_state * update
            np.multiply(d_state - d_skip, 1 - candidate * candidate, out=d_candidate)
            np.multiply(
                d_skip * (1 - update), prev_states[step] - candidate, out=d_update
            )
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_state_proj[step, 2 * units :]
            )
            np.multiply(
                d_candidate_proj * (1 - reset), candidate_proj[step], out=d_reset
            )
            d_state_proj[step, : 2 * units] = d_gates[step, : 2 * units]
            d_recurrent = (
                d_skip + weights.state_gates.T @ d_state_proj[step]
            ) * state_mask[step]
        grads.state_gates[:] = (d_state_proj @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.input_gates[:] = (d_gates @ embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = weights.input_gates.T @ d_gates
        symbols = inputs.ravel().astype(np.intp)
        for unit, column in enumerate(grads.embedding.T):
            column[:] = np.bincount(symbols, d_embedded[:, unit].ravel(), len(column))


class Trainer(NamedTuple):
    """Truncated backpropagation through time with Adam. Short streams use a smaller batch size."""

    window: int = 32
    most_lanes: int = 384
    fewest_updates: int = 64
    learning_rate: float = 0.05

    def train(
        self, network: Network, parameters: np.ndarray, streams: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, int]:
        """Train for one epoch and return the updated parameters and the number of symbols seen."""
        parameters = parameters.copy()
        first_moment, second_moment = np.zeros((2, len(parameters)), parameters.dtype)
        n_symbols = n_updates = 0
        for symbols in streams:
            n_symbols += len(symbols)
            batch_size = min(
                len(symbols) // (self.window * self.fewest_updates) + 1, self.most_lanes
            )
            padded = np.pad(
                symbols, (0, -len(symbols) % batch_size), constant_values=PADDING
            )
            inputs = _shift_right(padded).reshape(batch_size, -1).T.copy()
            targets = padded.reshape(batch_size, -1).T.copy()
            state = np.zeros((network.units, batch_size), parameters.dtype)
            for start in range(0, len(targets), self.window):
                steps = slice(start, start + self.window)
                grads, state = network.gradient(
                    parameters, inputs[steps], targets[steps], state
                )
                n_updates += 1
                first_moment += 0.2 * (grads - first_moment)
                second_moment += max(0.02, 1 / n_updates) * (
                    grads * grads - second_moment
                )
                # An epsilon of 1, about one symbol's gradient, damps updates for rare symbols.
                learning_rate = self.learning_rate * (1 - start / len(targets))
                parameters -= (
                    learning_rate * first_moment / (np.sqrt(second_moment) + 1)
                )
        return parameters, n_symbols


def _sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(
    output: np.ndarray,
    features: np.ndarray,
    choices: np.ndarray,
    d_output: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log probabilities of the target indices in ``choices``.

    If ``d_output`` is given, also fill it with the weight gradient and return the feature gradient.
    """
    flat_indices = choices.astype(np.intp) * len(choices) + np.arange(len(choices))
    logits = output @ features.T
    logits -= logits.max(axis=0)
    log_probs = logits.take(flat_indices)
    probs = np.exp(logits, out=logits)
    sum_exp = probs.sum(axis=0)
    log_probs -= np.log(sum_exp)
    if d_output is None:
        return log_probs, None
    probs *= 1 / sum_exp
    probs.ravel()[flat_indices] -= 1
    np.matmul(probs, features, out=d_output)
    return log_probs, probs.T @ output


def _shift_right(targets: np.ndarray) -> np.ndarray:
    """Shift the targets right by one step to build the inputs."""
    inputs = np.maximum(np.roll(targets, 1, axis=0), END)
    inputs[:1] = END
    return inputs


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Pack whole sequences into lanes of roughly equal length.

    Return the padded batch and the ``(slice, lane)`` index of each sequence.
    """
    batch_size = min(len(symbols) // int(lengths.max()), _SCORING_BATCH_SIZE)
    lane_heap = [(0, lane) for lane in range(batch_size)]
    sequence_indices = [()] * len(lengths)
    for i in np.argsort(-lengths, kind="stable").tolist():
        start, lane = lane_heap[0]
        sequence_indices[i] = (slice(start, start + int(lengths[i])), lane)
        heapq.heapreplace(lane_heap, (sequence_indices[i][0].stop, lane))
    targets = np.full((max(lane_heap)[0], batch_size), PADDING, symbols.dtype)
    for index, sequence in zip(sequence_indices, np.split(symbols, np.cumsum(lengths))):
        targets[index] = sequence
    return targets, sequence_indices
