"""A bidirectional GRU (gated recurrent unit) network that classifies every byte of a text.

Texts are split into windows, stored as the columns of a byte matrix padded with ``PADDING``. All
windows are processed together, so each time step takes a few matrix operations for the whole
batch. Each window's entry state is the final hidden state of the adjacent window in the same text.
"""

import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8.
PADDING = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
# The gates are sigmoids, 1 / (1 + exp(-x)), and the candidate is tanh(x) = 2 / (1 + exp(-2x)) - 1.
_GATE_EXPONENT_SCALES = np.array([-1, -1, -2], np.float32)[:, None, None]
_DIRECTIONS = (slice(None), slice(None, None, -1))
_INITIAL_PHASES = 4
# Training probabilities of resetting a window's entry state, and of swapping it with one from any language.
_FRESH_START, _SWITCH = 0.1, 0.2


class GruNetwork(NamedTuple):
    """Network weights. The first axis of every array except ``bias`` is the direction (forward, backward)."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class


class _StepCache(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    carried: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(num_classes: int, units: int, rng: np.random.Generator) -> GruNetwork:
    """Initialize random weights. Padding drives the update gate to zero, leaving the hidden state unchanged."""
    inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, units))
    inputs[:, _UPDATE] -= np.linspace(0, 3, units)
    inputs[:, _UPDATE, PADDING] = -60
    recurrent = rng.normal(0, 0.5 / units**0.5, (2, 3, units, units))
    output = rng.normal(0, 0.3, (2, num_classes, units))
    return GruNetwork(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, output, np.zeros(num_classes))
        )
    )


def compute_entry_states(
    network: GruNetwork,
    windows: np.ndarray,
    text_ids: np.ndarray,
    tolerance: float,
    scores: np.ndarray | None = None,
) -> np.ndarray:
    """Compute each window's initial hidden state per direction, treating windows of the same text as one sequence.

    Processing a long text sequentially would lose the benefit of batching. Instead, windows are processed
    in interleaved phases and recomputed whenever their entry state changes, until the error at every window
    boundary is within ``tolerance``. A tolerance of 0 is equivalent to sequential processing. The influence
    of an entry state decays, so few windows are recomputed. The number of phases doubles with each sweep,
    so the number of sweeps is logarithmic even without decay.

    If given, ``scores`` (direction, position, class, window) is filled with each window's latest output.
    """
    entry_states = np.zeros(
        (2, len(text_ids), network.inputs.shape[-1]), network.inputs.dtype
    )
    for direction, order in enumerate(_DIRECTIONS):
        ordered_windows = windows[order, order]
        ordered_states = entry_states[direction, order]
        indices = np.arange(len(text_ids))
        is_first = np.diff(text_ids[order], prepend=-1, append=-1) != 0
        index_in_text = indices - np.maximum.accumulate(indices * is_first[:-1])
        is_stale, phase_counts = ~is_first[1:] | (scores is not None), (
            _INITIAL_PHASES << sweep for sweep in count()
        )
        phase_masks = (
            index_in_text % num_phases == phase
            for num_phases in phase_counts
            for phase in range(num_phases)
        )
        output_batches, latest_idx = [], np.full(len(text_ids), -1)
        while is_stale.any():
            active_idx = np.flatnonzero(is_stale & next(phase_masks))
            if not len(active_idx):
                continue
            outputs = (
                None
                if scores is None
                else np.empty((*scores.shape[1:3], len(active_idx)), scores.dtype)
            )
            state = _run_direction(
                network,
                direction,
                ordered_windows.take(active_idx, axis=1),
                ordered_states[active_idx],
                outputs,
            )
            if scores is not None:
                latest_idx[active_idx] = (
                    latest_idx.max() + 1 + np.arange(len(active_idx))
                )
                output_batches.append(outputs)
            boundary_errors = np.abs(
                state - ordered_states[(active_idx + 1) % len(text_ids)]
            ).max(axis=1)
            has_changed = (boundary_errors > tolerance) & ~is_first[active_idx + 1]
            next_idx = active_idx[has_changed] + 1
            ordered_states[next_idx] = state[has_changed]
            is_stale[active_idx], is_stale[next_idx] = False, ~is_first[
                next_idx + 1
            ] | (scores is not None)
        if output_batches:
            np.concatenate([outputs[order] for outputs in output_batches], 2).take(
                latest_idx[order], 2, scores[direction], "clip"
            )
    return entry_states


def predict_texts(
    network: GruNetwork, windows: np.ndarray, text_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the result of :func:`compute_entry_states` followed by :func:`predict_positions`, without the extra pass."""
    scores = np.empty(
        (2, len(windows), len(network.bias), len(text_ids)), network.bias.dtype
    )
    compute_entry_states(network, windows, text_ids, tolerance, scores)
    scores[0] += scores[1]
    scores[0] += network.bias[:, None]
    return _softmax(scores[0])


def predict_positions(
    network: GruNetwork,
    windows: np.ndarray,
    entry_states: np.ndarray | None = None,
    caches: tuple[list, list] | None = None,
) -> np.ndarray:
    """Return the class probabilities at each position, with shape (class, position, window).

    Without ``entry_states`` from :func:`compute_entry_states`, each window is treated as a separate text.
    If given, ``caches`` collects each step's activations per direction for backpropagation.
    """
    scores = np.empty(
        (len(windows), len(network.bias), windows.shape[1]), network.bias.dtype
    )
    scores[:] = network.bias[:, None]
    for direction, order in enumerate(_DIRECTIONS):
        inputs = network.inputs[direction] * _GATE_EXPONENT_SCALES
        recurrent = network.recurrent[direction] * _GATE_EXPONENT_SCALES
        state = (
            np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
            if entry_states is None
            else entry_states[direction]
        )
        with np.errstate(over="ignore"):
            for byte_values, score in zip(windows[order], scores[order], strict=True):
                step = _forward_step(
                    state, inputs.take(byte_values, axis=1), state @ recurrent
                )
                state = step.after
                score += network.output[direction] @ state.T
                if caches:
                    caches[direction].append(step)
    return _softmax(scores)


def loss_and_gradient(
    network: GruNetwork,
    windows: np.ndarray,
    labels: np.ndarray,
    states: np.ndarray | None = None,
) -> tuple[float, GruNetwork]:
    """Return the mean cross-entropy of all positions against their window's label, and its gradient.

    Uses backpropagation through time. ``states`` holds the entry states and is updated in place to the final states.
    """
    caches: tuple[list, list] = ([], [])
    errors = predict_positions(network, windows, states, caches)
    loss_weights = ((windows != PADDING) / np.count_nonzero(windows != PADDING)).astype(
        errors.dtype
    )
    target_idx = (labels, slice(None), np.arange(len(labels)))
    loss = -float((np.log(errors[target_idx].T + 1e-30) * loss_weights).sum())
    errors[target_idx] -= 1
    errors *= loss_weights

    gradient = GruNetwork(*map(np.zeros_like, network))
    gradient.bias[:] = errors.sum(axis=(1, 2))
    for direction, order in enumerate(_DIRECTIONS):
        steps = _StepCache(*map(np.stack, zip(*caches[direction], strict=True)))
        if states is not None:
            states[direction] = steps.after[-1]
        gradient.output[direction] = np.tensordot(errors[:, order], steps.after, 2)
        state_grads = np.tensordot(errors[:, order], network.output[direction], (0, 0))
        input_grads, gradient.recurrent[direction] = _backprop_through_time(
            network.recurrent[direction], steps, state_grads
        )
        units = input_grads.shape[-1]
        flat_idx = (
            windows[order].astype(np.int64)[..., None] * units + np.arange(units)
        ).ravel()
        for gate, embedding_grad in enumerate(gradient.inputs[direction]):
            embedding_grad.flat = np.bincount(
                flat_idx, input_grads[gate].ravel(), embedding_grad.size
            )
    return loss, gradient


def train(
    streams: Sequence[np.ndarray], width: int, units: int, steps: int, batch: int = 256
) -> GruNetwork:
    """Train a network with Adam on one byte stream per class, for at least ``steps`` steps and one full epoch.

    Each batch has the same number of ``width``-byte windows from every class. Short streams are repeated with
    different window boundaries. Hidden states carry over between batches and are occasionally swapped between
    classes, so the network learns both to retain a language and to detect a switch. Training is deterministic.
    """
    rng = np.random.default_rng(0)
    num_classes = len(streams)
    network = init_network(num_classes, units, rng)
    max_windows = math.ceil(max(map(len, streams)) / width)
    class_batch_size = math.ceil(
        np.clip(max_windows / steps, batch / num_classes / 4, batch / num_classes)
    )
    steps = max(steps, math.ceil(max_windows / class_batch_size))
    windows_by_class = (
        rng.permutation(np.resize(stream, (steps * class_batch_size, width)))
        for stream in streams
    )
    batches = np.hstack(
        [
            windows.reshape(steps, class_batch_size, width)
            for windows in windows_by_class
        ]
    )
    labels = np.repeat(np.arange(num_classes), class_batch_size)
    states = np.zeros((2, num_classes * class_batch_size, units), np.float32)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, windows in enumerate(batches, 1):
        draws = rng.random(len(labels))
        states[:, draws < _SWITCH] = rng.permutation(states[:, draws < _SWITCH], axis=1)
        states[:, draws > 1 - _FRESH_START] = 0
        _, gradient = loss_and_gradient(network, windows.T.copy(), labels, states)
        grad_norm = sum(float(np.square(grad).sum()) for grad in gradient) ** 0.5
        learning_rate = 0.05 * min(1.0, 2.1 - 2 * step / steps)
        for weights, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments, strict=True
        ):
            grad /= max(1.0, grad_norm)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return network


def _run_direction(
    network: GruNetwork,
    direction: int,
    windows: np.ndarray,
    state: np.ndarray,
    scores: np.ndarray | None,
) -> np.ndarray:
    """Advance ``state`` through ``windows`` in one direction, writing each position's output to ``scores``.

    This is an inference-only equivalent of :func:`_forward_step`: it caches no activations and reuses two buffers.
    Gates are stored as 1 + tanh(x / 2), which is twice the sigmoid.
    """
    inputs = network.inputs[direction] * _GATE_EXPONENT_SCALES / -2
    recurrent = network.recurrent[direction] / 2
    activations, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
    (update, reset, candidate), gates, output = (
        activations,
        activations[:_CANDIDATE],
        network.output[direction],
    )
    for position, byte_values in enumerate(windows):
        inputs.take(byte_values, 1, activations, "clip")
        np.matmul(state, recurrent, out=hidden_proj)
        gates += hidden_proj[:_CANDIDATE]
        np.tanh(gates, out=gates)
        gates += 1
        reset *= hidden_proj[_CANDIDATE]
        candidate += reset
        np.tanh(candidate, out=candidate)
        candidate -= state
        candidate *= update
        candidate *= 0.5
        state += candidate
        if scores is not None:
            np.matmul(output, state.T, out=scores[position])
    return state


def _forward_step(
    state: np.ndarray, gates: np.ndarray, hidden_proj: np.ndarray
) -> _StepCache:
    """Run one GRU time step. ``gates`` and ``hidden_proj`` are the input and hidden-state terms of the three exponents."""
    update, reset, candidate = gates
    gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
    _scaled_sigmoid_inplace(gates[:_CANDIDATE], 1)
    candidate += reset * hidden_proj[_CANDIDATE]
    _scaled_sigmoid_inplace(candidate, 2)
    candidate -= 1
    next_state = candidate - state
    next_state *= update
    next_state += state
    return _StepCache(
        state, update, reset, hidden_proj[_CANDIDATE], candidate, next_state
    )


def _scaled_sigmoid_inplace(exponents: np.ndarray, height: int) -> None:
    np.exp(exponents, out=exponents)
    exponents += 1
    np.divide(height, exponents, out=exponents)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores.transpose(1, 0, 2)


def _backprop_through_time(
    recurrent: np.ndarray, steps: _StepCache, state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate ``state_grads`` through time and return the gradients of the gate inputs and recurrent weights."""
    prev_state, update, reset, hidden_proj, candidate, _ = steps
    d_candidate = update * (1 - candidate**2)
    d_update = (candidate - prev_state) * update * (1 - update)
    d_reset = (
        d_candidate
        * hidden_proj
        / _GATE_EXPONENT_SCALES[_CANDIDATE]
        * reset
        * (1 - reset)
    )
    d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
    recurrent_t = recurrent.transpose(0, 2, 1).copy()
    retention = 1 - update
    for position in range(len(state_grads) - 1, 0, -1):
        grad = state_grads[position]
        state_grads[position - 1] += grad * retention[position] + (
            (d_hidden_proj[:, position] * grad) @ recurrent_t
        ).sum(axis=0)
    units = state_grads.shape[-1]
    recurrent_grad = prev_state.reshape(-1, units).T @ (
        d_hidden_proj * state_grads
    ).reshape(3, -1, units)
    return np.stack([d_update, d_reset, d_candidate]) * state_grads, recurrent_grad
