"""A character-level BiLSTM with a linear-chain CRF layer: training and inference in NumPy.

Lample et al., "Neural Architectures for Named Entity Recognition" (2016). Tag 0 is outside any
span, and implicitly precedes and follows every sequence. Arrays are time-major with the batch axis
last, so each step works on long contiguous rows.

Gates and cells use the activation ``x / sqrt(1 + x * x)``. It has the range of tanh and the same
slope at zero, but needs no exponential, which would be nearly half of the network's compute cost.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

# The vocabulary is the ASCII codes, one ID for all other characters, and one for padding.
NOT_ASCII, PADDING = 128, 129
OUTSIDE = 0

_SOFTMAX_LOSS_WEIGHT = 0.1
_CHAR_CLASSES = (
    string.digits,
    string.ascii_letters + "\x80",
    string.ascii_uppercase,
    string.whitespace,
)
_ONE_HOT_CHARS = string.punctuation + "0at"
# A character's embedding is the sum of its feature embeddings. Padding has no features, so it leaves
# a zero state unchanged, and the backward LSTM effectively starts at a window's last real character.
_FEATURES = np.array(
    [
        [True, *(chr(code) in group for group in (*_CHAR_CLASSES, *_ONE_HOT_CHARS))]
        for code in range(129)
    ]
    + [[False] * (1 + len(_CHAR_CLASSES) + len(_ONE_HOT_CHARS))],
    np.float32,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and hyperparameters for training with Adam."""

    hidden: int = 16
    embedding: int = 8
    steps: int = 600
    batch: int = 32
    learning_rate: float = 0.02
    seed: int = 0


class Network(NamedTuple):
    """Model weights. ``gates`` and ``emissions`` have one matrix per direction."""

    embeddings: np.ndarray
    gates: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray


class _LstmStep(NamedTuple):
    """One step's activations. ``gates`` stacks the input, forget and output gates and the candidate."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    cell: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


def tag_scores(
    network: Network, char_ids: np.ndarray, time_slice: slice = slice(None)
) -> np.ndarray:
    """Return ``(time, tag, batch)`` emission scores in ``time_slice`` for ``(time, batch)`` input.

    Other time steps only provide context, so each direction stops once it has covered the slice.
    """
    start, end, _ = time_slice.indices(len(char_ids))
    forward = islice(_doubled_states(network, 0, char_ids[:end]), start, None)
    backward = islice(
        _doubled_states(network, 1, char_ids[start:][::-1]), len(char_ids) - end, None
    )
    forward_weights, backward_weights = network.emissions / 2
    scores = np.empty(
        (end - start, len(forward_weights), char_ids.shape[1]), forward_weights.dtype
    )
    for step_scores, hidden in zip(scores, forward, strict=True):
        np.matmul(forward_weights, hidden, out=step_scores)
    for step_scores, hidden in zip(scores[::-1], backward, strict=True):
        step_scores += backward_weights @ hidden
    return scores


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tag sequences, shaped ``(time, batch)``. Padding is tagged ``OUTSIDE``.

    Backtracking computes the predecessor only for the tag on the best path.
    """
    trellis = _mask_padding(scores, np.arange(len(scores))[:, None] >= lengths)
    trellis[0] += transitions[OUTSIDE, :, None]
    for prev_scores, step_scores in pairwise(trellis):
        step_scores += (prev_scores[:, None] + transitions[:, :, None]).max(axis=0)
        step_scores -= step_scores[OUTSIDE]
    path = [np.full(len(lengths), OUTSIDE)]
    for step_scores in trellis[::-1]:
        path.append((step_scores + transitions[:, path[-1]]).argmax(axis=0))
    return np.array(path[:0:-1], np.uint8)


def train(
    char_ids: np.ndarray, tags: np.ndarray, num_tags: int, config: TrainingConfig
) -> Network:
    """Fit a network to windows of character IDs and their tags, both shaped ``(time, window)``.

    Most windows start from the previous batch's final state, so the network learns to handle
    sequences much longer than a training window.
    """
    rng = np.random.default_rng(config.seed)
    network = init_network(num_tags, config, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    state = np.zeros((2, 2, config.hidden, config.batch), np.float32)
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(char_ids.shape[1], size=config.batch)
        state *= rng.random(config.batch) < 0.75
        _, grads, state = loss_and_gradients(
            network, char_ids[:, batch_indices], tags[:, batch_indices], state
        )
        clip_factor = max(
            1, np.sqrt(sum(np.vdot(grad, grad) for grad in grads)) / config.batch
        )
        lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / clip_factor - m)
            v += 0.01 * ((grad / clip_factor) ** 2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def init_network(
    num_tags: int, config: TrainingConfig, rng: np.random.Generator
) -> Network:
    """Initialize a network with small random weights and zero transition scores."""
    input_size = config.hidden + config.embedding
    weights = (
        rng.normal(0, 0.7, (config.embedding, _FEATURES.shape[1])),
        rng.normal(0, 0.5 / input_size**0.5, (2, 4 * config.hidden, input_size)),
        rng.normal(0, 0.1, (2, num_tags, config.hidden)),
        np.zeros((num_tags, num_tags)),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def loss_and_gradients(
    network: Network,
    char_ids: np.ndarray,
    tags: np.ndarray,
    state: np.ndarray | None = None,
) -> tuple[float, Network, np.ndarray]:
    """Return the negative log-likelihood, its gradients, and the final hidden and cell states.

    The loss combines the CRF loss with an auxiliary per-character softmax loss. The latter keeps a
    wide margin between tag scores on plain text, which lets a decoder skip it without a search.
    """
    steps = list(_forward_steps(network, char_ids, state))
    scores = _mask_padding(
        _emission_scores(network, iter(steps), char_ids.shape), char_ids == PADDING
    )
    loss, grad_scores, grad_transitions = _crf_loss(scores, tags, network.transitions)
    aux_loss, aux_grad_scores = _softmax_loss(scores, tags)
    grad_scores += _SOFTMAX_LOSS_WEIGHT * aux_grad_scores
    grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_from_emissions = network.emissions.mT @ grad_scores

    cache = _LstmStep(*map(np.stack, zip(*steps, strict=True)))
    hidden_size = cache.hidden.shape[2]
    input_gate, forget_gate, output_gate, candidate = np.split(cache.gates, 4, axis=2)
    dhidden_dcell = output_gate * _activation_derivative(cache.squashed)
    grad_gates = np.stack(
        [
            _activation_derivative(2 * input_gate - 1) / 2 * candidate,
            _activation_derivative(2 * forget_gate - 1) / 2 * cache.cell_before,
            _activation_derivative(2 * output_gate - 1) / 2 * cache.squashed,
            _activation_derivative(candidate) * input_gate,
        ],
        axis=2,
    ).reshape(cache.gates.shape)
    grad_inputs = np.empty_like(cache.inputs)
    grad_hidden = 0
    grad_cell = 0
    for t in reversed(range(len(steps))):
        grad_hidden = grad_hidden + grad_from_emissions[t]
        grad_cell = grad_cell + grad_hidden * dhidden_dcell[t]
        grad_gates[t] *= np.concatenate(
            [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
        )
        grad_inputs[t] = network.gates.mT @ grad_gates[t]
        grad_hidden = grad_inputs[t, :, :hidden_size]
        grad_cell = grad_cell * forget_gate[t]

    grad_embedded = grad_inputs[:, 0, hidden_size:] + grad_inputs[::-1, 1, hidden_size:]
    grads = Network(
        (grad_embedded @ _FEATURES[char_ids]).sum(axis=0),
        (grad_gates @ cache.inputs.mT).sum(axis=0),
        (grad_scores @ cache.hidden.mT).sum(axis=0),
        grad_transitions,
    )
    return (
        loss + _SOFTMAX_LOSS_WEIGHT * aux_loss,
        grads,
        np.stack([cache.hidden[-1], cache.cell[-1]]),
    )


def _forward_steps(
    network: Network, char_ids: np.ndarray, state: np.ndarray | None = None
) -> Iterator[_LstmStep]:
    hidden_size = network.emissions.shape[2]
    embeddings = network.embeddings @ _FEATURES.T
    zero_state = np.zeros((2, 2, hidden_size, char_ids.shape[1]), embeddings.dtype)
    hidden, cell = zero_state if state is None else state
    for ids_by_direction in zip(char_ids, char_ids[::-1], strict=True):
        inputs = np.empty(
            (2, hidden_size + len(embeddings), char_ids.shape[1]), embeddings.dtype
        )
        inputs[:, :hidden_size] = hidden
        for direction, step_ids in enumerate(ids_by_direction):
            embeddings.take(
                step_ids, axis=1, out=inputs[direction, hidden_size:], mode="wrap"
            )
        gates = _activation(network.gates @ inputs)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        prev_cell = cell
        cell = gates[:, hidden_size : 2 * hidden_size] * cell
        cell += gates[:, :hidden_size] * gates[:, 3 * hidden_size :]
        activated_cell = _activation(cell)
        hidden = gates[:, 2 * hidden_size : 3 * hidden_size] * activated_cell
        yield _LstmStep(inputs, gates, prev_cell, cell, activated_cell, hidden)


def _doubled_states(
    network: Network, direction: int, char_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one direction's hidden states, scaled by 2. Each step overwrites the yielded array.

    Inference needs no earlier activations, so all steps reuse a few buffers that stay in the CPU
    cache. The gates range from 0 to 2 here; halved weights compensate for the doubled hidden state.
    """
    hidden_size = network.emissions.shape[2]
    embeddings = network.embeddings @ _FEATURES.T
    weights = network.gates[direction].copy()
    weights[:, :hidden_size] /= 2
    buffer_sizes = (
        hidden_size + len(embeddings),
        4 * hidden_size,
        4 * hidden_size,
        hidden_size,
    )
    inputs, preactivations, gates, cell = (
        np.zeros((size, char_ids.shape[1]), embeddings.dtype) for size in buffer_sizes
    )
    sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
        : 3 * hidden_size
    ], np.split(gates, 4)
    hidden = inputs[:hidden_size]
    embedded = inputs[hidden_size:]
    for step_ids in char_ids:
        embeddings.take(step_ids, axis=1, out=embedded, mode="wrap")
        _activation(np.matmul(weights, inputs, out=preactivations), out=gates)
        sigmoid_gates += 1
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=candidate)
        cell *= 0.5
        yield np.multiply(output_gate, _activation(cell, out=candidate), out=hidden)


def _activation(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    norms = np.square(values, out=out)
    norms += 1
    return np.divide(values, np.sqrt(norms, out=norms), out=norms)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_activation`` from its output values."""
    complement = np.maximum(1 - activations**2, 0)
    return complement * np.sqrt(complement)


def _emission_scores(
    network: Network, steps: Iterator[_LstmStep], shape: tuple[int, int]
) -> np.ndarray:
    scores = np.zeros(
        (shape[0], len(network.transitions), shape[1]), network.gates.dtype
    )
    for t, step in enumerate(steps):
        forward, backward = network.emissions @ step.hidden
        scores[t] += forward
        scores[-1 - t] += backward
    return scores


def _mask_padding(scores: np.ndarray, is_padding: np.ndarray) -> np.ndarray:
    """Mask the scores so that ``OUTSIDE`` is the only possible tag at padded positions."""
    padding_scores = np.where(np.arange(scores.shape[1]) == OUTSIDE, 0, -np.inf).astype(
        scores.dtype
    )
    return np.where(is_padding[:, None], padding_scores[:, None], scores)


def _softmax_loss(scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray]:
    one_hot = tags[:, None] == np.arange(scores.shape[1])[:, None]
    log_probs = scores - scores.max(axis=1, keepdims=True)
    log_probs -= np.log(np.exp(log_probs).sum(axis=1, keepdims=True))
    return float(-log_probs[one_hot].sum()), np.exp(log_probs) - one_hot


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using scaled forward-backward."""
    pad_width = ((1, 1), (0, 0))
    one_hot = np.pad(tags, pad_width)[:, None] == np.arange(len(transitions))[:, None]
    one_hot = one_hot.astype(float)
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.concatenate(
        [one_hot[:1], np.exp(scores - max_scores, dtype=float), one_hot[-1:]]
    )
    exp_transitions = np.exp(transitions, dtype=float)

    alpha = exp_scores.copy()
    scales = np.ones((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(1, len(exp_scores)):
        alpha[t] *= exp_transitions.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    weighted_beta = exp_scores / scales
    beta = np.ones_like(exp_scores)
    for t in reversed(range(len(exp_scores) - 1)):
        beta[t] = exp_transitions @ weighted_beta[t + 1]
        weighted_beta[t] *= beta[t]

    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (alpha[:-1] @ weighted_beta[1:].mT).sum(axis=0)
    gold_score = (
        np.take_along_axis(scores - max_scores, tags[:, None], 1).sum()
        + (observed_counts * transitions).sum()
    )
    grad_scores = (alpha * beta - one_hot)[1:-1]
    grads = (
        grad.astype(scores.dtype)
        for grad in (grad_scores, expected_counts - observed_counts)
    )
    return float(np.log(scales).sum() - gold_score), *grads
