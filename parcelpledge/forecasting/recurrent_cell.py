"""The arithmetic of a small gated recurrent network, as it runs inside a task.

Month by month the network reads the previous value and gives a normal distribution for the next.
``forecasting.recurrent`` prepares its input and coordinates training.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from parcelpledge.session import register_pickle_by_value

register_pickle_by_value(__name__)

HIDDEN_SIZE = 16
_SPREAD_FLOOR = 0.01


class Batch(NamedTuple):
    """Scaled ``values`` by window and month, ``covariates`` for the same, and a category each."""

    values: np.ndarray
    covariates: np.ndarray
    category: np.ndarray


class Network:
    """Named views into one flat vector of weights, which is what tasks exchange."""

    def __init__(self, weights: np.ndarray, covariates: int):
        reads = 1 + covariates + HIDDEN_SIZE
        ends = np.cumsum([reads * 2 * HIDDEN_SIZE, HIDDEN_SIZE * 2, 2])
        cell, head, bias, categories = np.split(weights, ends)
        self.weights = weights
        self.covariates = covariates
        self.cell = cell.reshape(reads, -1)
        self.head = head.reshape(HIDDEN_SIZE, 2)
        self.bias = bias
        self.categories = categories.reshape(-1, 2 * HIDDEN_SIZE)

    @classmethod
    def initial(cls, covariates: int, categories: int, seed: int) -> "Network":
        """Random shared weights. Categories start equal, so their number changes nothing yet."""
        shared = np.random.default_rng(seed).normal(
            0, 0.1, (covariates + HIDDEN_SIZE + 2) * 2 * HIDDEN_SIZE
        )
        per_category = np.zeros(categories * 2 * HIDDEN_SIZE)
        return cls(np.concatenate([shared, [1.0, -1.0], per_category]), covariates)

    def _step(self, state, previous, covariates, category) -> tuple[np.ndarray, tuple]:
        reads = np.column_stack([previous, covariates, state])
        signal = np.tanh(reads @ self.cell + self.categories[category])
        gate = (1 + signal[:, :HIDDEN_SIZE]) / 2
        proposal = signal[:, HIDDEN_SIZE:]
        return state + gate * (proposal - state), (
            reads,
            signal,
            gate,
            proposal - state,
        )

    def _distribution(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean, log_spread = (state @ self.head + self.bias).T
        return mean, np.exp(log_spread) + _SPREAD_FLOOR

    def loss_and_gradient(self, batch: Batch, context: int) -> tuple[float, np.ndarray]:
        """The mean negative log-likelihood of the months after ``context``, and its gradient."""
        values, covariates, category = batch
        state = np.zeros((len(values), HIDDEN_SIZE))
        steps = {}
        for month in range(1, values.shape[1]):
            state, memo = self._step(
                state, values[:, month - 1], covariates[:, month], category
            )
            steps[month] = (state, *memo)

        loss, back = 0.0, np.zeros_like(state)
        slope = Network(np.zeros_like(self.weights), self.covariates)
        for month, (state, reads, signal, gate, change) in reversed(steps.items()):
            if month >= context:
                mean, spread = self._distribution(state)
                miss = (mean - values[:, month]) / spread
                loss += np.sum(miss**2 / 2 + np.log(spread))
                by_log_spread = (1 - miss**2) * (1 - _SPREAD_FLOOR / spread)
                output = np.column_stack([miss / spread, by_log_spread])
                slope.head += state.T @ output
                slope.bias += output.sum(axis=0)
                back = back + output @ self.head.T
            inner = np.hstack([back * change / 2, back * gate]) * (1 - signal**2)
            slope.cell += reads.T @ inner
            np.add.at(slope.categories, category, inner)
            back = back * (1 - gate) + inner @ self.cell[-HIDDEN_SIZE:].T
        scored = values[:, context:].size
        return loss / scored, slope.weights / scored

    def descend(self, batches: Iterator[Batch], context: int, rate: float) -> None:
        """Take one Adam step per batch, in place, with the gradient's length limited to 1."""
        trend = np.zeros_like(self.weights)
        energy = np.zeros_like(self.weights)
        for step, batch in enumerate(batches, start=1):
            gradient = self.loss_and_gradient(batch, context)[1]
            gradient /= max(1.0, np.linalg.norm(gradient))
            trend += 0.1 * (gradient - trend)
            energy += 0.001 * (gradient**2 - energy)
            size = np.sqrt(energy / (1 - 0.999**step)) + 1e-8
            self.weights -= rate * trend / (1 - 0.9**step) / size

    def sample(self, batch: Batch, random: np.random.Generator) -> np.ndarray:
        """Continue each window's values to the end of its covariates, feeding each draw back in."""
        values, covariates, category = batch
        path = list(values.T)
        state = np.zeros((len(values), HIDDEN_SIZE))
        for month in range(1, covariates.shape[1]):
            state, _ = self._step(
                state, path[month - 1], covariates[:, month], category
            )
            if month == len(path):
                path.append(random.normal(*self._distribution(state)))
        return np.column_stack(path[values.shape[1] :])
