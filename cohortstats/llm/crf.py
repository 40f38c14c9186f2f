"""Batched linear-chain conditional random field (CRF) over hashed features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 17

_LANE_STEPS = 256
# Clip scores to within this range of an item's maximum score to prevent underflow.
_SCORE_RANGE = 30.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences. Each item indexes one of ``kinds`` distinct observations, which hold the features."""

    kind: np.ndarray
    ends_chain: np.ndarray
    kinds: int
    feature_kind: np.ndarray
    feature: np.ndarray


@dataclass(frozen=True)
class Crf:
    """CRF with emission ``weights`` indexed by label and feature, and label-to-label ``transitions`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each item (columns), given its full sequence."""
        emissions, forward, backward = self._forward_backward(batch)
        joint = forward * emissions * backward
        return joint / joint.sum(axis=0)

    def loss_and_gradient(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, "Crf"]:
        """Return the negative log-likelihood of the true labels and its gradient (expected minus observed counts)."""
        emissions, forward, backward = self._forward_backward(batch)
        positions = np.arange(len(labels))
        pair_starts = np.flatnonzero(~batch.ends_chain)
        exp_transitions = np.exp(self.transitions)

        left = (forward * emissions)[:, pair_starts]
        right = (emissions * backward)[:, pair_starts + 1]
        pair_totals = (left * (exp_transitions @ right)).sum(axis=0)
        transition_grad = exp_transitions * ((left / pair_totals) @ right.T)
        np.subtract.at(
            transition_grad, (labels[pair_starts], labels[pair_starts + 1]), 1
        )

        residuals = forward * emissions * backward
        residuals /= residuals.sum(axis=0)
        # Chain rule: P(sequence) is P(first label) times the product of P(label | previous label).
        label_probs = residuals[labels, positions]
        next_scores = exp_transitions[labels[pair_starts]].T * right
        label_probs[pair_starts + 1] = next_scores[
            labels[pair_starts + 1], np.arange(len(pair_starts))
        ] / next_scores.sum(axis=0)
        residuals[labels, positions] -= 1
        observation_grad = [
            np.bincount(batch.kind, row, batch.kinds) for row in residuals
        ]
        weight_grad = np.array(
            [
                np.bincount(batch.feature, row[batch.feature_kind], 2**FEATURE_BITS)
                for row in observation_grad
            ]
        )
        return float(-np.log(label_probs).sum()), Crf(weight_grad, transition_grad)

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.array(
            [
                np.bincount(batch.feature_kind, row[batch.feature], batch.kinds)
                for row in self.weights
            ]
        )
        exp_scores = np.exp(
            np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE)
        ).astype(np.float32)
        emissions = exp_scores.take(batch.kind, axis=1)
        exp_transitions = np.exp(self.transitions - self.transitions.max()).astype(
            np.float32
        )
        is_sequence_start = np.roll(batch.ends_chain, 1)
        backward = _forward_messages(
            emissions[:, ::-1], exp_transitions, is_sequence_start[::-1]
        )[:, ::-1]
        return (
            emissions,
            _forward_messages(emissions, exp_transitions.T, batch.ends_chain),
            backward,
        )


def _forward_messages(
    emissions: np.ndarray, transition_matrix: np.ndarray, is_sequence_end: np.ndarray
) -> np.ndarray:
    """Compute each item's incoming forward message, normalised to sum to one.

    Items are reshaped into fixed-length lanes and vectorised across them, so the steps per sweep do not
    grow with sequence length. Each lane starts from a uniform message, and the sweep is repeated with
    the previous lane's outgoing message until these boundary messages converge.
    """
    num_labels, num_items = emissions.shape
    num_steps = min(num_items, _LANE_STEPS)
    padding = -num_items % num_steps
    lane_emissions = np.pad(
        emissions, ((0, 0), (0, padding)), constant_values=1
    ).reshape(num_labels, -1, num_steps)
    lane_emissions = np.ascontiguousarray(lane_emissions.transpose(2, 0, 1))
    reset_mask = np.ascontiguousarray(
        np.pad(is_sequence_end, (0, padding)).reshape(-1, num_steps).T
    )

    incoming = np.full(
        (num_steps + 1, *lane_emissions.shape[1:]), 1 / num_labels, np.float32
    )
    while True:
        for step in range(num_steps):
            outgoing = transition_matrix @ (incoming[step] * lane_emissions[step])
            np.copyto(outgoing, 1, where=reset_mask[step])
            np.divide(outgoing, outgoing.sum(axis=0), out=incoming[step + 1])
        if np.allclose(
            incoming[0, :, 1:], incoming[num_steps, :, :-1], rtol=1e-5, atol=0
        ):
            return (
                incoming[:num_steps]
                .transpose(1, 2, 0)
                .reshape(num_labels, -1)[:, :num_items]
            )
        incoming[0, :, 1:] = incoming[num_steps, :, :-1]


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    num_labels: int,
    learning_rate: float = 0.2,
    tolerance: float = 0.004,
) -> Crf:
    """Fit a CRF by maximum likelihood with Adagrad, until an epoch improves by at most ``tolerance`` nats per item."""
    model = Crf(
        np.zeros((num_labels, 2**FEATURE_BITS)), np.zeros((num_labels, num_labels))
    )
    # Initialise the squared-gradient accumulators to one to dampen updates for rare features.
    accumulators = Crf(np.ones_like(model.weights), np.ones_like(model.transitions))
    num_items = sum(len(labels) for _, labels in batches)
    previous_loss = np.inf
    while True:
        epoch_loss = 0.0
        for batch, labels in batches:
            loss, gradient = model.loss_and_gradient(batch, labels)
            epoch_loss += loss
            for params, grad, accumulator in zip(
                *(vars(crf).values() for crf in (model, gradient, accumulators))
            ):
                accumulator += grad**2
                params -= learning_rate * grad / np.sqrt(accumulator)
        if not previous_loss - epoch_loss > tolerance * num_items:
            return model
        previous_loss = epoch_loss
