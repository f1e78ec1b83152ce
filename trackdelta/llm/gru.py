"""A gated recurrent network (Cho et al., 2014) that predicts the next symbol, for use inside one task.

The output softmax is factored by classes (Goodman, 2001): a family of classes, the class within its family, and the
symbol within its class. Activations are laid out as (step, unit, lane); lanes are sequences that advance side by side.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from trackdelta.llm.softmax import OutputLayer

END_SYMBOL = 0
"""The symbol that ends a document. As an input it starts the next one, from a blank state."""

_SCORING_BATCH_SIZE = 32_768
_MAX_GRADIENT_NORM = 1.0


class GruWeights(NamedTuple):
    """Views into one flat vector. The rows of the gates are those of update, reset and candidate, in that order."""

    embedding: np.ndarray
    input: np.ndarray
    gate_bias: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    """One row per symbol, then one per class, then one per family, as in ``output_bias``."""
    output_bias: np.ndarray


def compute_class_bounds(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Bounds that cut the symbols into runs of equal square-rooted frequency. Sorted counts give the cheapest ones."""
    mass = np.cumsum(np.sqrt(counts))
    cuts = np.searchsorted(mass, mass[-1] * np.arange(1, n_classes) / n_classes)
    return np.unique([0, *cuts, len(counts)])


class GruNetwork:
    """The network whose weights are ``vector``, for the classes of symbols between ``class_bounds``."""

    def __init__(
        self, class_bounds: np.ndarray, units: int, vector: np.ndarray | None = None
    ):
        self.class_bounds = class_bounds
        self.units = units
        self.n_symbols = int(class_bounds[-1])
        n_classes = len(class_bounds) - 1
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_bounds)
        )
        self.family_size = math.ceil(math.sqrt(n_classes))
        self._family_bounds = np.array(
            [*range(0, n_classes, self.family_size), n_classes]
        )
        gates = 3 * units
        outputs = self.n_symbols + n_classes + len(self._family_bounds) - 1
        self._shapes = GruWeights(
            (self.n_symbols, units),
            (gates, units),
            (gates, 1),
            (gates, units),
            (outputs, units),
            (outputs, 1),
        )
        self._ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        self.vector = (
            np.zeros(self._ends[-1], np.float32) if vector is None else vector.copy()
        )
        self.weights = self._views(self.vector)

    @classmethod
    def untrained(
        cls, counts: np.ndarray, n_classes: int, units: int, seed: int
    ) -> GruNetwork:
        """A network that starts out predicting each symbol by its share of ``counts``."""
        network = cls(compute_class_bounds(counts, n_classes), units)
        weights = network.weights
        random = np.random.default_rng(seed)
        weights.embedding[:] = random.normal(0, 0.1, weights.embedding.shape)
        weights.output[:] = random.normal(0, 0.01, weights.output.shape)
        for matrix in (weights.input, weights.recurrent):
            matrix[:] = random.uniform(-1, 1, matrix.shape) / np.sqrt(units)
        # Units start with memories of different lengths.
        weights.gate_bias[:units, 0] = np.linspace(-1, 3, units)
        classes = np.add.reduceat(counts, network.class_bounds[:-1])
        weights.output_bias[:, 0] = np.log(
            [*counts, *classes, *np.add.reduceat(classes, network._family_bounds[:-1])]
        )
        return network

    def _views(self, vector: np.ndarray) -> GruWeights:
        return GruWeights(
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(vector, self._ends), self._shapes)
            )
        )

    def _cell(self) -> np.ndarray:
        """All of a step's weights as one matrix, since one product costs less than several small ones and their sums.

        Its columns take the state, the embedded input and a 1. Its rows give the update gate, the reset gate, and the
        candidate's two parts: that of the input, and that of the state, which has yet to pass the reset gate.
        """
        weights, units = self.weights, self.units
        cell = np.zeros((4 * units, 2 * units + 1), self.vector.dtype)
        cell[:-units, units:] = np.hstack([weights.input, weights.gate_bias])
        cell[: 2 * units, :units], cell[-units:, :units] = (
            weights.recurrent[:-units],
            weights.recurrent[-units:],
        )
        return cell

    def _advance(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """The state after each step of ``inputs`` (step, lane). ``tape`` receives what backpropagation needs."""
        units = self.units
        cell = self._cell()
        half = np.array(0.5, state.dtype)
        # The logistic function is the tanh of half its argument, moved to between 0 and 1.
        cell[: 2 * units] *= half
        fed = np.empty((len(inputs) + 1, 2 * units + 1, inputs.shape[1]), state.dtype)
        fed[:-1, units:-1] = self.weights.embedding.take(inputs, axis=0).transpose(
            0, 2, 1
        )
        fed[0, :units], fed[:, -1] = state, 1
        active = np.empty((4 * units, inputs.shape[1]), state.dtype)
        gates, (update, reset, candidate, recalled) = active[: 2 * units], np.split(
            active, 4
        )
        carried = (inputs != END_SYMBOL).astype(state.dtype)
        states = fed[1:, :units]
        for step, (goes_on, given, after) in enumerate(
            zip(carried.all(axis=1).tolist(), fed, states)
        ):
            if not goes_on:
                given = np.vstack([given[:units] * carried[step], given[units:]])
            np.matmul(cell, given, out=active)
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            recalled *= reset
            candidate += recalled
            np.tanh(candidate, out=candidate)
            np.subtract(given[:units], candidate, out=after)
            after *= update
            after += candidate
            if tape is not None:
                tape.append(
                    (
                        given,
                        None if goes_on else carried[step],
                        *active.reshape(4, units, -1).copy(),
                    )
                )
        return states

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        wanted: np.ndarray,
        gradient: GruWeights | None = None,
    ):
        """Log probabilities of the ``wanted`` ``targets``, 0 elsewhere; and the loss's gradient by state."""
        weights, bounds = self.weights, self.class_bounds
        places = np.flatnonzero(wanted)
        places = places[
            np.argsort(self.class_of.take(targets.take(places)), kind="stable")
        ]
        symbols = targets.take(places)
        classes = self.class_of.take(symbols).astype(np.int64)
        families = classes // self.family_size
        runs = np.searchsorted(classes, np.arange(len(bounds)))

        # A last unit that is always 1 carries the bias through the matrix products.
        flat = np.ones((*targets.shape, self.units + 1), states.dtype)
        flat[..., :-1] = states.transpose(0, 2, 1)
        seen = flat.reshape(targets.size, -1).take(places, axis=0)
        layer = OutputLayer(
            weights.output, weights.output_bias, seen, learning=gradient is not None
        )
        class_rows = self.n_symbols + self._family_bounds
        found = layer.pick(
            [class_rows[-1], len(weights.output)], [0, len(places)], families
        )
        found += layer.pick(
            class_rows, runs[self._family_bounds], classes - families * self.family_size
        )
        found += layer.pick(bounds, runs, symbols - bounds.take(classes))
        log_probabilities = np.zeros(targets.shape)
        log_probabilities.put(places, found)
        if gradient is None:
            return log_probabilities, None
        gradient.output[:], gradient.output_bias[:] = (
            layer.by_weight[:, :-1],
            layer.by_weight[:, -1:],
        )
        origins = np.zeros(targets.shape, np.int64)
        origins.put(places, np.arange(len(places)))
        by_state = layer.by_state.take(origins, axis=0)
        by_state[~wanted] = 0
        return log_probabilities, by_state.transpose(0, 2, 1)

    def loss_gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        wanted: np.ndarray,
        state: np.ndarray,
    ):
        """A window's negative log-likelihood, its gradient as far back as the window's start, and the last state."""
        vector = np.zeros_like(self.vector)
        tape = []
        units = self.units
        cell = self._cell()
        gradient = self._views(vector)
        states = self._advance(inputs, state, tape)
        log_probabilities, by_state = self._predict(states, targets, wanted, gradient)
        by_active = np.empty((4 * units, inputs.shape[1]), state.dtype)
        by_update, by_reset, by_candidate, by_recalled = np.split(by_active, 4)
        by_cell = np.zeros_like(cell)
        by_embedded = np.empty((units, *inputs.shape))
        back = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            fed, carried, update, reset, candidate, recalled = tape[step]
            back += by_state[step]
            kept = back * update
            back -= kept
            np.multiply(back, states[step] - candidate, out=by_update)
            np.multiply(back, 1 - np.square(candidate), out=by_candidate)
            np.multiply(by_candidate, reset, out=by_recalled)
            np.multiply(by_candidate - by_recalled, recalled, out=by_reset)
            by_cell += by_active @ fed.T
            by_fed = cell[:, :-1].T @ by_active
            back, by_embedded[:, step] = kept + by_fed[:units], by_fed[units:]
            if carried is not None:
                back *= carried
        gradient.input[:], gradient.gate_bias[:] = (
            by_cell[:-units, units:-1],
            by_cell[:-units, -1:],
        )
        gradient.recurrent[:] = np.vstack(
            [by_cell[: 2 * units, :units], by_cell[-units:, :units]]
        )
        symbols = inputs.ravel().astype(np.int64)
        for unit in range(units):
            gradient.embedding[:, unit] = np.bincount(
                symbols, by_embedded[unit].ravel(), self.n_symbols
            )
        return -log_probabilities.sum(), vector, states[-1]

    def _window_gradients(
        self, symbols: np.ndarray, lanes: int, window: int
    ) -> Iterator[np.ndarray]:
        """Cut documents that lie end to end into lanes, and walk them window by window, carrying the state."""
        lanes = min(lanes, max(1, len(symbols) // (window * window)))
        steps = -(-len(symbols) // lanes)
        padded = np.pad(
            symbols, (1, steps * lanes - len(symbols)), constant_values=END_SYMBOL
        )
        real = np.arange(steps * lanes) < len(symbols)
        laid = [
            np.ascontiguousarray(row.reshape(lanes, steps).T)
            for row in (padded[:-1], padded[1:], real)
        ]
        state = np.zeros((self.units, lanes), self.vector.dtype)
        for first in range(0, steps, window):
            _, gradient, state = self.loss_gradient(
                *(part[first : first + window] for part in laid), state
            )
            yield gradient * (1 / (window * lanes))

    def train(
        self, streams: Iterable[np.ndarray], lanes: int, window: int, rate: float
    ) -> int:
        """One pass of truncated backpropagation with Adam (Kingma and Ba, 2015). Returns the number of symbols."""
        mean = np.zeros_like(self.vector)
        square = np.zeros_like(self.vector)
        updates = 0
        n_symbols = 0
        for symbols in streams:
            n_symbols += len(symbols)
            for gradient in self._window_gradients(symbols, lanes, window):
                if (norm := float(np.linalg.norm(gradient))) > _MAX_GRADIENT_NORM:
                    gradient *= _MAX_GRADIENT_NORM / norm
                updates += 1
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                self.vector -= (
                    rate
                    * (1 - 0.99**updates) ** 0.5
                    / (1 - 0.9**updates)
                    * mean
                    / (np.sqrt(square) + 1e-5)
                )
        return n_symbols

    def log_likelihoods(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        at_once: int = _SCORING_BATCH_SIZE,
    ) -> np.ndarray:
        """The natural log probability of each document of a ragged array, each of which ends in ``END``.

        Every document has a lane of its own, whose state is carried from window to window until the document ends.
        """
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        inputs = np.concatenate([[END_SYMBOL], symbols])
        totals = np.zeros(len(order))
        state = np.zeros((self.units, len(order)), self.vector.dtype)
        done = 0
        while lanes := np.count_nonzero(lengths > done):
            steps = np.arange(
                done, min(done + max(1, at_once // lanes), lengths[lanes // 2])
            )[:, None]
            places = np.minimum(starts[:lanes] + steps, len(symbols) - 1)
            states = self._advance(inputs[places], state[:, :lanes])
            totals[order[:lanes]] += self._predict(
                states, symbols[places], steps < lengths[:lanes]
            )[0].sum(axis=0)
            state, done = states[-1], done + len(steps)
        return totals
