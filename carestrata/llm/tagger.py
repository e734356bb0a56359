"""A character-level BiLSTM-CRF tagger (Huang, Xu and Yu, 2015), implemented in NumPy.

Arrays are batch-last, and both directions are computed in one matrix multiplication. Gates and the
cell state use clipping instead of sigmoid or tanh, at a tenth of the cost of an exponential.

Tags use the BIO scheme: 0 is outside, and span kind k has begin tag 2k + 1 and inside tag 2k + 2.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

ALPHABET_SIZE = 128
OUTSIDE_TAG = 0

_FORBIDDEN_TRANSITION_SCORE = -1e4


def _allowed_transitions(num_tags: int) -> np.ndarray:
    """Return the BIO transition mask: an inside tag may only follow a tag of the same kind."""
    prev_tag, next_tag = np.indices((num_tags, num_tags))
    return (
        (next_tag == OUTSIDE_TAG)
        | (next_tag % 2 == 1)
        | ((prev_tag + 1) // 2 == next_tag // 2)
    )


def _clip(values: np.ndarray, low: int, high: int) -> None:
    values.clip(np.float32(low), np.float32(high), out=values)


class Tagger(NamedTuple):
    """BiLSTM-CRF model weights.

    In each direction, ``gates`` is applied to (character embedding, 1, hidden state) and
    ``readout`` to (1, hidden state), where the constant 1 is the bias input.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_kinds: int, embedding_dim: int = 7, hidden_dim: int = 10, seed: int = 0
    ) -> "Tagger":
        """Return a randomly initialised model that tags every character as outside."""
        rng = np.random.default_rng(seed)
        num_tags = 1 + 2 * num_kinds
        gates = rng.normal(0, 0.08, (2, 4 * hidden_dim, embedding_dim + 1 + hidden_dim))
        gates[:, :, embedding_dim] = np.repeat([0.5, 0.7, 0.6, 0], hidden_dim)
        readout = np.zeros((2, num_tags, 1 + hidden_dim))
        readout[:, OUTSIDE_TAG, 0] = 1
        embedding = rng.normal(0, 0.7, (embedding_dim, ALPHABET_SIZE))
        weights = (embedding, gates, readout, np.zeros((num_tags, num_tags)))
        return cls(*(weight.astype(np.float32) for weight in weights))

    @property
    def transition_scores(self) -> np.ndarray:
        return np.where(
            _allowed_transitions(len(self.transitions)),
            self.transitions,
            _FORBIDDEN_TRANSITION_SCORE,
        )

    def emissions(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute emission scores [step, tag, sequence] for symbols [step, sequence].

        Pass ``tape`` during training to record activations for backpropagation.
        """
        (num_steps, batch_size), dtype = symbols.shape, self.gates.dtype
        embedding_dim = len(self.embedding)
        hidden_dim = self.gates.shape[1] // 4
        inputs = np.zeros((2, embedding_dim + 1 + hidden_dim, batch_size), dtype)
        inputs[:, embedding_dim] = 1
        gates = np.empty((2, 4 * hidden_dim, batch_size), dtype)
        cell = np.zeros((2, hidden_dim, batch_size), dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        scores = np.zeros((num_steps, len(self.transitions), batch_size), dtype)
        for step in range(num_steps):
            positions = (step, num_steps - 1 - step)
            for direction, position in enumerate(positions):
                self.embedding.take(
                    symbols[position], 1, inputs[direction, :embedding_dim], "clip"
                )
            np.matmul(self.gates, inputs, out=gates)
            _clip(gates[:, : 3 * hidden_dim], 0, 1)
            _clip(candidate, -1, 1)
            if tape is not None:
                tape.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=candidate)
            _clip(cell, -1, 1)
            np.multiply(output_gate, cell, out=inputs[:, embedding_dim + 1 :])
            for position, direction_scores in zip(
                positions, self.readout @ inputs[:, embedding_dim:]
            ):
                scores[position] += direction_scores
        return scores

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Compute the negative log-likelihood and its gradient by backpropagation through time."""
        tape = []
        embedding_dim = len(self.embedding)
        hidden_dim = self.gates.shape[1] // 4
        emissions = self.emissions(symbols, tape)
        loss, d_scores, d_transitions = _crf_loss(
            emissions, self.transition_scores, tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(self.gates.dtype)

        inputs, gates, prev_cell = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        unclipped = forget_gate * prev_cell + input_gate * candidate
        cell = unclipped.clip(-1, 1)
        is_unsaturated = np.abs(unclipped) < 1
        d_gates = np.concatenate([candidate, prev_cell, cell, input_gate], axis=2)
        d_gates *= (gates != 0) & (np.abs(gates) < 1)
        d_hidden = self.readout[:, :, 1:].mT @ d_scores
        d_inputs = np.zeros((len(tape) + 1, *inputs.shape[1:]), inputs.dtype)
        d_cell = 0
        for step in reversed(range(len(tape))):
            d_state = d_hidden[step] + d_inputs[step + 1, :, -hidden_dim:]
            d_cell = (d_cell + d_state * output_gate[step]) * is_unsaturated[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            np.matmul(self.gates.mT, d_gates[step], out=d_inputs[step])
            d_cell = d_cell * forget_gate[step]

        d_embedded = (
            d_inputs[:-1, 0, :embedding_dim] + d_inputs[-2::-1, 1, :embedding_dim]
        )
        grads_by_dim = d_embedded.swapaxes(0, 1).reshape(embedding_dim, -1)
        d_embedding_rows = [
            np.bincount(symbols.ravel(), grads, ALPHABET_SIZE) for grads in grads_by_dim
        ]
        d_readout = (d_scores @ np.insert(output_gate * cell, 0, 1, axis=2).mT).sum(
            axis=0
        )
        d_weights = (d_gates @ inputs.mT).sum(axis=0)
        return loss, Tagger(
            np.stack(d_embedding_rows), d_weights, d_readout, d_transitions
        )

    def finds_spans(self, emissions: np.ndarray) -> np.ndarray:
        """Return whether each sequence's best path has a span, using Viterbi without backtracking."""
        scores = self.transition_scores[:, :, None]
        best_scores = emissions[0] + scores[OUTSIDE_TAG]
        outside_scores = best_scores[OUTSIDE_TAG].copy()
        path_scores = np.empty(
            (len(best_scores), *best_scores.shape), best_scores.dtype
        )
        for step_emissions in emissions[1:]:
            best_scores = (
                np.add(best_scores[:, None], scores, out=path_scores).max(axis=0)
                + step_emissions
            )
            outside_scores = (
                outside_scores
                + scores[OUTSIDE_TAG, OUTSIDE_TAG]
                + step_emissions[OUTSIDE_TAG]
            )
        return best_scores.max(axis=0) > outside_scores

    def best_tags(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode each sequence's Viterbi path from concatenated emissions [position, tag]."""
        scores = self.transition_scores.astype(float)
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        best_scores = emissions[starts] + scores[OUTSIDE_TAG]
        backpointers = np.zeros(emissions.shape, np.uint8)
        for step, count in enumerate(active_counts[1:], 1):
            path_scores = best_scores[:count, None, :] + scores.T
            positions = starts[:count] + step
            backpointers[positions] = path_scores.argmax(axis=2)
            best_scores[:count] = path_scores.max(axis=2) + emissions[positions]
        tags = np.zeros(len(emissions), np.uint8)
        current_tags = best_scores.argmax(axis=1)
        for step in reversed(range(len(active_counts))):
            positions = starts[: active_counts[step]] + step
            tags[positions] = current_tags[: len(positions)]
            current_tags[: len(positions)] = backpointers[positions, tags[positions]]
        return tags


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Compute the CRF loss and its gradients with the scaled forward-backward algorithm.

    Each sequence is treated as if preceded by an outside tag.
    """
    emissions = emissions.astype(float)
    exp_transitions = np.exp(transitions.astype(float))
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions)
    num_steps = len(emissions)
    forward = np.zeros((num_steps + 1, *exp_emissions.shape[1:]))
    scales = np.empty(tags.shape)
    forward[0, OUTSIDE_TAG] = 1
    for step in range(num_steps):
        unscaled = exp_transitions.T @ forward[step] * exp_emissions[step]
        scales[step] = unscaled.sum(axis=0)
        forward[step + 1] = unscaled / scales[step]
    exp_emissions /= scales[:, None]
    backward = np.ones_like(exp_emissions)
    for step in range(num_steps - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_emissions[step] * backward[step])

    one_hot_tags = tags[:, None] == np.arange(len(exp_transitions))[:, None]
    observed_transitions = np.zeros_like(exp_transitions)
    np.add.at(
        observed_transitions, (np.insert(tags[:-1], 0, OUTSIDE_TAG, axis=0), tags), 1
    )
    loss = (
        np.log(scales).sum()
        - emissions[one_hot_tags].sum()
        - (observed_transitions * transitions).sum()
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward).mT
    ).sum(axis=0)
    return (
        loss,
        forward[1:] * backward - one_hot_tags,
        expected_transitions - observed_transitions,
    )


def train(
    tagger: Tagger,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.02,
) -> Tagger:
    """Train with Adam, gradient norm clipping at 1, and linear warmup and decay to zero."""
    weights = Tagger(*(weight.copy() for weight in tagger))
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in tagger] for _ in range(2)
    )
    for step, (symbols, tags) in zip(range(1, num_steps + 1), batches):
        _, grads = weights.loss_and_gradient(symbols, tags)
        norm = max(np.sqrt(sum((grad**2).sum() for grad in grads)), 1)
        step_size = learning_rate * min(2 * (1 - step / (num_steps + 1)), step / 20, 1)
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
