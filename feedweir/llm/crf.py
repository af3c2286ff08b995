"""Forward-backward inference in a linear-chain conditional random field.

All sequences in a batch are concatenated. Arrays have shape (labels, positions), and the `is_start`
mask (stored as `Posterior.first`) marks the first position of each sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Positions are split into lanes of this length, and each step is vectorized across the lanes.
LANE_LENGTH = 64


@dataclass(frozen=True)
class Posterior:
    """The posterior distribution over label sequences for a batch."""

    potentials: np.ndarray
    passing: np.ndarray
    first: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.forward * self.potentials * self.backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each ordered pair of labels."""
        alpha = (self.forward * self.potentials)[:, :-1]
        weighted_beta = (self.potentials * self.backward)[:, 1:]
        normalizers = ((self.passing.T @ alpha) * weighted_beta).sum(axis=0)
        return self.passing * (
            (alpha * (~self.first[1:] / normalizers)) @ weighted_beta.T
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the posterior. `transitions[a, b]` scores the transition from label `a` to `b`."""
    potentials = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(transitions - transitions.max()).astype(potentials.dtype)
    forward = _compute_messages(potentials, exp_transitions, is_start)
    backward = _compute_messages(
        potentials[:, ::-1], exp_transitions.T, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    return Posterior(potentials, exp_transitions, is_start, forward, backward)


def _compute_messages(
    potentials: np.ndarray, exp_transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position, up to a scaling factor.

    Each lane depends on the previous lane's outgoing message, so the lanes are recomputed until
    those messages converge. The result matches one sequential pass over each sequence. The effect
    of earlier positions decays quickly, so two iterations nearly always suffice at any length.
    """
    num_labels, length = potentials.shape
    num_lanes = -(-length // LANE_LENGTH)
    padding = -length % LANE_LENGTH
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    step_potentials = np.ascontiguousarray(
        padded.reshape(num_labels, num_lanes, LANE_LENGTH).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(num_lanes, LANE_LENGTH)
        .T
    )
    messages = np.empty_like(step_potentials)
    incoming = np.ones_like(step_potentials[0])
    for _ in range(num_lanes):
        message = incoming
        for step in range(LANE_LENGTH):
            messages[step] = np.where(reset_mask[step], 1, message)
            belief = messages[step] * step_potentials[step]
            message = exp_transitions.T @ (belief / belief.sum(axis=0))
        prev_incoming = incoming
        incoming = np.roll(message, 1, axis=1)
        if np.allclose(incoming, prev_incoming, atol=0):
            break
    return messages.transpose(1, 2, 0).reshape(num_labels, num_lanes * LANE_LENGTH)[
        :, :length
    ]
