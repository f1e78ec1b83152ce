from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest

from trackdelta.llm.batches import lengths_to_offsets
from trackdelta.llm.softmax import OutputLayer

# Output rows (SIZES) and hidden states (WIDTHS) per softmax group. Covers a single-class group, a group with no
# states, several groups that share a block and two that exceed the block size.
SIZES = [1, 5, 9, 12, 3, 48, 70_000]
WIDTHS = [4, 0, 300, 200, 50, 3000, 2]


@pytest.mark.parametrize("dtype, tolerance", [(np.float32, 1e-4), (np.float64, 1e-9)])
@pytest.mark.parametrize("spread", [0.0, 0.5, 2.0, 40.0])
def test_log_probabilities_and_gradients_match_reference_softmax(
    dtype, tolerance, spread
):
    rng = np.random.default_rng(0)
    row_offsets = lengths_to_offsets(SIZES)
    state_offsets = lengths_to_offsets(WIDTHS)
    weights = (spread * rng.standard_normal((row_offsets[-1], 5))).astype(dtype)
    states = np.hstack(
        [rng.uniform(-1, 1, (state_offsets[-1], 4)), np.ones((state_offsets[-1], 1))]
    ).astype(dtype)
    targets = rng.integers(np.repeat(SIZES, WIDTHS))
    layer = OutputLayer(weights[:, :-1], weights[:, -1:], states, learning=True)
    actual = layer.pick(row_offsets, state_offsets, targets)

    for (row_start, row_end), (start, end) in zip(
        pairwise(row_offsets), pairwise(state_offsets)
    ):
        logits = states[start:end].astype(np.float64) @ weights[row_start:row_end].T
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        is_target = targets[start:end, None] == np.arange(row_end - row_start)
        grad_logits = np.exp(log_probs) - is_target
        assert np.allclose(actual[start:end], log_probs[is_target], 0, tolerance)
        assert np.allclose(
            layer.by_weight[row_start:row_end],
            grad_logits.T @ states[start:end],
            0,
            tolerance * (end - start),
        )
        assert np.allclose(
            layer.by_state[start:end],
            grad_logits @ weights[row_start:row_end, :-1],
            0,
            tolerance * (1 + spread),
        )


def test_empty_states_return_no_probabilities():
    layer = OutputLayer(
        np.ones((3, 2)), np.ones((3, 1)), np.ones((0, 3)), learning=True
    )
    assert (
        not layer.pick([0, 3], [0, 0], np.zeros(0, np.int64)).size
        and not layer.by_weight.any()
    )
