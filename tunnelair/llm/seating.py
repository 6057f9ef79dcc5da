"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

Predictions need only the table count for each word, not individual table assignments. Given a
restaurant's gamma-distributed *rate* and its parent's probabilities, those counts are independent:

    P(t tables | c customers)  is proportional to  S(c, t) * (discount * rate * parent) ** t

where S is the generalized Stirling number, which sums the weights of all assignments to t tables
(Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). All table counts can therefore
be resampled at once, regardless of their customer counts, before the rates are resampled.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tunnelair.llm import arrays

TABULATED_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYorParams:
    """The `discount` and `strength` hyperparameters for one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Return each word's predictive probability, given the customer and table counts."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_probs
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_rates(
        self, total_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        return rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, table_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts. `table_rates` is the restaurant rate times the parent probability."""
        tables = np.minimum(customers, 1)
        movable_indices = np.flatnonzero(customers > 1)
        sizes = np.minimum(customers[movable_indices], TABULATED_CUSTOMERS + 1).astype(
            np.int16
        )
        for size, members in arrays.groups(sizes):
            indices = movable_indices[members]
            weight = np.maximum(
                self.discount * table_rates[indices].astype(np.float64), 1e-300
            )
            if size > TABULATED_CUSTOMERS:
                tables[indices] = self._draw_for_crowds(customers[indices], weight, rng)
            else:
                tables[indices] = self._draw_exactly(size, weight, rng)
        return tables

    def _draw_exactly(
        self, size: int, weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        log_weights = self._log_stirling[size, 1 : size + 1] + np.outer(
            np.log(weight), range(size)
        )
        cumulative = np.exp(
            log_weights - log_weights.max(axis=1, keepdims=True)
        ).cumsum(axis=1)
        return 1 + (cumulative < rng.random((len(weight), 1)) * cumulative[:, -1:]).sum(
            axis=1
        )

    def _draw_for_crowds(
        self, customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample approximate table counts when `customers` exceeds `TABULATED_CUSTOMERS`.

        Uses a binomial matched to the distribution's saddle-point mean and variance.
        The saddle point z solves weight * z * (1 - z) ** (discount - 1) = customers.
        """
        low = np.full(len(weight), -200.0)
        high = np.zeros(len(weight))
        for _ in range(60):
            log1m_z = (low + high) / 2
            expected_customers = (
                weight * -np.expm1(log1m_z) * np.exp((self.discount - 1) * log1m_z)
            )
            exceeds_target = expected_customers > customers
            low = np.where(exceeds_target, log1m_z, low)
            high = np.where(exceeds_target, high, log1m_z)
        mean = weight * -np.expm1(self.discount * log1m_z) / self.discount
        variance_reduction = customers / (1 + (1 - self.discount) * np.expm1(-log1m_z))
        mean_extra_tables = mean * (1 - 1 / customers)
        trials = np.maximum(
            np.rint(mean_extra_tables * np.minimum(mean / variance_reduction, 1e6)), 1
        )
        return 1 + rng.binomial(
            trials.astype(np.int64), np.minimum(mean_extra_tables / trials, 1)
        )

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Log generalized Stirling numbers, indexed by customer count and table count.

        The recurrence has two cases: the last customer starts a new table or joins an existing one.
        """
        log_stirling = np.full((TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
        log_stirling[1, 1] = 0
        for c in range(1, TABULATED_CUSTOMERS):
            join_term = log_stirling[c, 1 : c + 1] + np.log(
                c - self.discount * np.arange(1, c + 1)
            )
            log_stirling[c + 1, 1 : c + 2] = np.logaddexp(
                log_stirling[c, : c + 1], np.append(join_term, -np.inf)
            )
        return log_stirling
