"""A softmax output layer in which each group of states has its own range of output rows, for use within one task.

It relies on two optimisations. Logits are computed in blocks that fit in the CPU cache, with small groups packed into
one block. In single precision, exp(x) is computed as exp(x / n) ** n by repeatedly squaring a four-term Taylor series,
because numpy vectorises addition and multiplication on every CPU but exp only on some. The resulting log probabilities
are accurate to about four decimal places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_BLOCK_LOGITS = 1 << 16

# Slices of unequal size are padded to share a block. This many logits cost about as much as a separate block.
_MAX_PADDING = 1 << 13

# The series is 1 + t + t**2 / 2 + t**3 / 6. With v = (1 + t) * _EXP_SCALE it equals v * (v**2 + _EXP_SLOPE) + 1 / 3.
_EXP_SCALE = 6 ** (-1 / 3)
_EXP_SLOPE = 1 / (2 * _EXP_SCALE)

# Each squaring divides the truncation error by eight and doubles the rounding error. This count roughly balances them.
_NUM_SQUARINGS = 7


class _SoftmaxSlice(NamedTuple):
    """A softmax over the output rows ``low:high`` for each of the states ``begin:end``."""

    low: int
    high: int
    begin: int
    end: int


def _split_into_blocks(
    row_offsets: Sequence[int], state_offsets: Sequence[int]
) -> Iterator[list[_SoftmaxSlice]]:
    """Yield blocks of slices for :meth:`OutputLayer.pick`, splitting large groups and packing small ones together."""
    block, height, block_logits = [], 0, 0
    for (low, high), (begin, end) in zip(
        pairwise(map(int, row_offsets)), pairwise(map(int, state_offsets))
    ):
        n_rows = high - low
        width = max(1, _BLOCK_LOGITS // n_rows)
        for start in range(begin, end, width):
            stop = min(start + width, end)
            slice_logits = n_rows * (stop - start)
            padded_size = max(height, n_rows) * (stop - block[0].begin) if block else 0
            if padded_size > min(
                _BLOCK_LOGITS, block_logits + slice_logits + _MAX_PADDING
            ):
                yield block
                block, height, block_logits = [], 0, 0
            block.append(_SoftmaxSlice(low, high, start, stop))
            height = max(height, n_rows)
            block_logits = block_logits + slice_logits
    if block:
        yield block


def _approximate_exp(values: np.ndarray) -> np.ndarray:
    """Approximate exp(x) in place for x <= 0, given ``values`` of (1 + x / 2**_NUM_SQUARINGS) * _EXP_SCALE."""
    # Clamp the input: the approximation diverges for very negative x, where exp(x) is effectively 0.
    factor = np.zeros_like(values)
    np.maximum(values, factor, out=values)
    np.square(values, out=factor)
    factor += _EXP_SLOPE
    values *= factor
    values += 1 / 3
    for _ in range(_NUM_SQUARINGS):
        np.square(values, out=values)
    return values


class OutputLayer:
    """Applies ``weights`` and ``bias`` to ``states``, which holds one state per row with a 1 appended for the bias.

    If ``learning`` is true, :meth:`pick` accumulates the gradients of the negative log likelihood in ``by_state`` and
    ``by_weight``. The last column of ``by_weight`` is the bias gradient.
    """

    def __init__(
        self,
        weights: np.ndarray,
        bias: np.ndarray,
        states: np.ndarray,
        learning: bool = False,
    ):
        self._weights = weights
        self._states = states
        self._learning = learning
        self._by_series = states.dtype == np.float32
        self._scale = _EXP_SCALE / 2**_NUM_SQUARINGS if self._by_series else 1
        self._scaled = np.hstack([weights, bias]) * self._scale
        if learning:
            self.by_weight = np.zeros_like(self._scaled)
            self.by_state = np.zeros((len(states), weights.shape[1]), states.dtype)

    def pick(
        self,
        row_offsets: Sequence[int],
        state_offsets: Sequence[int],
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the log probability of each state's target.

        States between two consecutive ``state_offsets`` use a softmax over the output rows between the corresponding
        ``row_offsets``. Their ``targets`` are indices relative to the first of those rows.
        """
        states = self._states
        log_probs = np.empty(len(targets))
        for block in _split_into_blocks(row_offsets, state_offsets):
            start, stop = block[0].begin, block[-1].end
            logits = np.full(
                (max(high - low for low, high, *_ in block), stop - start),
                -np.inf,
                states.dtype,
            )
            views = [
                logits[: high - low, begin - start : end - start]
                for low, high, begin, end in block
            ]
            for view, (low, high, begin, end) in zip(views, block):
                np.matmul(self._scaled[low:high], states[begin:end].T, out=view)
            log_probs[start:stop] = self._softmax(logits, targets[start:stop])
            if self._learning:
                for view, (low, high, begin, end) in zip(views, block):
                    self.by_weight[low:high] += view @ states[begin:end]
                    self.by_state[begin:end] += view.T @ self._weights[low:high]
        return log_probs

    def _softmax(self, scaled_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each column's target log probability. In training, ``scaled_logits`` becomes the logit gradient."""
        target_indices = targets * len(targets) + np.arange(len(targets))
        max_logits = scaled_logits.max(axis=0)
        target_logits = (scaled_logits.take(target_indices) - max_logits) / self._scale
        if self._by_series:
            exp_logits = _approximate_exp(
                np.subtract(scaled_logits, max_logits - _EXP_SCALE, out=scaled_logits)
            )
        else:
            exp_logits = np.exp(scaled_logits - max_logits, out=scaled_logits)
        totals = exp_logits.sum(axis=0)
        if self._learning:
            exp_logits *= 1 / totals
            exp_logits.ravel()[target_indices] -= 1
        return target_logits - np.log(totals)
