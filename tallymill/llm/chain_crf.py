"""Inference in linear-chain conditional random fields (Lafferty, McCallum and Pereira, ICML 2001)."""

import numpy as np

from tallymill.llm.batches import lengths_to_offsets, get_parent_indices, concat_ranges

# Keeps every label's probability nonzero so that products do not underflow to zero.
_MIN_LOG_ODDS = -60.0


class ForwardBackward:
    """Forward-backward algorithm, vectorized over a batch of sequences.

    ``scores`` has one row per label and one column per token, with sequences of the given ``lengths``
    concatenated. ``transitions[a, b]`` scores label ``b`` following label ``a``. Tokens are packed in time-major
    order, longest sequence first, so that one matrix product advances all sequences by a time step.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        time_steps = concat_ranges(np.zeros_like(lengths), lengths)
        self._running = np.bincount(time_steps)
        step_offsets = lengths_to_offsets(self._running)
        self._slots = (
            step_offsets[time_steps]
            + np.argsort(np.argsort(-lengths, kind="stable"))[
                get_parent_indices(lengths)
            ]
        )

        token_indices = np.empty_like(self._slots)
        token_indices[self._slots] = np.arange(len(token_indices))
        emissions = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_ODDS)).take(
            token_indices, axis=1
        )
        self._moves = np.exp(transitions)

        # Both the forward and backward messages include the current token's emission potential.
        forward = emissions.copy()
        backward = emissions.copy()
        adjacent_steps = list(
            zip(
                step_offsets[:-1].tolist(),
                step_offsets[1:].tolist(),
                self._running[1:].tolist(),
            )
        )
        for prev_offset, next_offset, batch_size in adjacent_steps:
            message = self._moves.T @ forward[:, prev_offset : prev_offset + batch_size]
            forward[:, next_offset : next_offset + batch_size] *= message / message[0]
        for prev_offset, next_offset, batch_size in reversed(adjacent_steps):
            message = self._moves @ backward[:, next_offset : next_offset + batch_size]
            backward[:, prev_offset : prev_offset + batch_size] *= message / message[0]
        self._forward = forward
        self._backward = backward
        self._evidence = emissions

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each token, in the same layout as ``scores``."""
        weights = self._forward / self._evidence * self._backward
        return (weights / weights.sum(axis=0)).take(self._slots, axis=1)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each label pair, summed over all sequences."""
        prev_forward = self._forward[
            :, concat_ranges(lengths_to_offsets(self._running)[:-2], self._running[1:])
        ]
        next_backward = self._backward[:, self._running[:1].sum() :]
        normalizers = (prev_forward * (self._moves @ next_backward)).sum(axis=0)
        return self._moves * ((prev_forward / normalizers) @ next_backward.T)
