"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

With discount d, the c customers of a dish occupy t tables with probability proportional to
S(c, t) * weight^t, where S is a generalized Stirling number (Teh, 2006). The weight is the product
of d, the dish's parent probability and the restaurant's auxiliary Gamma variable (see ``vigour``).
Dishes are conditionally independent given that variable, so each dish's table count is resampled in
a single draw, regardless of its customer count.

Sampling is exact. It uses inverse transform sampling where S(c, t) is precomputed, and rejection
sampling for larger counts, where individual values are computed with Cauchy's integral formula.
"""

import math
from functools import cached_property

import numpy as np

from taxolink.llm.chunks import groups

MAX_TABULATED_CUSTOMERS = 512

# Midpoint-rule quadrature nodes along one half of a hyperbolic contour.
_QUADRATURE_STEP = 0.15
_QUADRATURE_NODES = np.arange(_QUADRATURE_STEP / 2, 4.5, _QUADRATURE_STEP)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    # A vectorized function cannot be pickled once it has been called, so create one per call.
    return np.vectorize(math.lgamma, otypes=[float])(values)


class TableSampler:
    """Table-count sampler for one level's restaurants, which share a discount and a strength."""

    def __init__(self, discount: float, strength: float):
        if not (0 < discount <= 0.99 and strength > 0):
            raise ValueError(
                "the discount must lie in (0, 0.99] and the strength be positive"
            )
        self.discount, self.strength = discount, strength

    @cached_property
    def stirling_table(self) -> np.ndarray:
        """Lookup table of log S(c, t) for up to ``MAX_TABULATED_CUSTOMERS`` customers."""
        table = np.full(
            (MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf
        )
        table[0, 0] = 0
        for customers in range(MAX_TABULATED_CUSTOMERS):
            tables = np.arange(1, customers + 1)
            existing_table_term = table[customers, tables] + np.log(
                customers - self.discount * tables
            )
            table[customers + 1, tables] = np.logaddexp(
                table[customers, tables - 1], existing_table_term
            )
            table[customers + 1, customers + 1] = 0
        return table

    def log_stirling(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Compute log(S(c, t) / (c - 1)!) for customer counts in the hundreds or above.

        The ratio is the coefficient of z^(c - 1) in ((1 - s^d) / d)^(t - 1) s^(d - 1) / (t - 1)!,
        with s = 1 - z. The integration contour passes through the saddle point to avoid numerical
        cancellation.
        """
        d = self.discount
        c = customers[:, None]
        extra_tables = tables[:, None] - 1.0
        low = np.full(c.shape, -45.0)
        high = np.full(c.shape, 45.0)
        for _ in range(36):
            log_odds = (low + high) / 2
            z = 1 / (1 + np.exp(-log_odds))
            log_s = -np.logaddexp(0, log_odds)
            slope_term = d / np.expm1(-d * log_s)
            past_saddle = (extra_tables * slope_term + 2 - d) * np.exp(log_odds) > c
            low = np.where(past_saddle, low, log_odds)
            high = np.where(past_saddle, log_odds, high)
        s = np.exp(log_s)
        curvature_term = slope_term * (1 - d - slope_term)
        second_deriv = extra_tables * curvature_term + 2 - d + c * (s / z) ** 2
        third_deriv = extra_tables * (
            2 * curvature_term
            - slope_term * (d + slope_term) * (1 - d - 2 * slope_term)
        )
        third_deriv += 2 * (2 - d) - 2 * c * (s / z) ** 3
        # The contour rises from the real axis with the steepest-descent path's width and curvature.
        width = s / np.sqrt(second_deriv)
        curvature = third_deriv / second_deriv**1.5 / 3
        contour = width * (
            curvature * (np.cosh(_QUADRATURE_NODES) - 1)
            + 1j * np.sinh(_QUADRATURE_NODES)
        )
        dz = (
            width
            * (curvature * np.sinh(_QUADRATURE_NODES) + 1j * np.cosh(_QUADRATURE_NODES))
            * _QUADRATURE_STEP
        )

        log_s_contour = log_s + np.log(1 - contour / s)
        log_integrand = (
            extra_tables * np.log(-np.expm1(d * log_s_contour))
            + (d - 1) * log_s_contour
        )
        log_integrand -= c * (np.log(1 + contour / z) - np.logaddexp(0, -log_odds))
        log_peak = log_integrand[:, :1].real
        integral = (np.exp(log_integrand - log_peak) * dz).imag.sum(axis=1) / np.pi
        return (
            log_peak[:, 0]
            + np.log(integral)
            - (tables - 1) * np.log(d)
            - _log_gamma(tables)
        )

    def vigour(self, total_tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable, scaled by the discount."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def predictive(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return the predictive probability of a dish for a restaurant's next customer."""
        new_table_mass = self.strength + self.discount * total_tables
        discounted_count = customers - self.discount * tables
        return (discounted_count + new_table_mass * parent_prob) / (
            self.strength + total_customers
        )

    def draw(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count given ``customers``. ``weights`` has one row per chain."""
        weights = np.maximum(weights, 1e-300)
        tables = np.tile(np.minimum(customers, 1), (len(weights), 1))
        for count, indices in groups(
            np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1)
        ):
            if count > MAX_TABULATED_CUSTOMERS:
                for chain_tables, chain_weights in zip(tables, weights):
                    chain_tables[indices] = self.draw_crowded(
                        customers[indices], chain_weights[indices], rng
                    )
            elif count > 1:
                support = np.arange(1, count + 1)[:, None, None]
                log_masses = self.stirling_table[count, support] + support * np.log(
                    weights[:, indices]
                )
                cumulative = np.cumsum(
                    np.exp(log_masses - log_masses.max(axis=0)), axis=0
                )
                thresholds = cumulative[-1] * rng.random(cumulative.shape[1:])
                tables[:, indices] += (cumulative < thresholds).sum(axis=0)
        return tables

    def _bulk(self, customers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return three ascending table counts around the mean, about a standard deviation apart."""
        discount = self.discount
        other_customers = customers - 1.0
        low = np.full(weights.shape, -700.0)
        high = np.zeros(weights.shape)
        for _ in range(50):
            log_s = (low + high) / 2
            log_customers = (
                np.log(weights) + np.log(-np.expm1(log_s)) + (discount - 1) * log_s
            )
            exceeds_target = log_customers > np.log(other_customers)
            low = np.where(exceeds_target, log_s, low)
            high = np.where(exceeds_target, high, log_s)
        mean = -np.expm1(discount * low) * weights / discount
        variance = mean - other_customers * np.exp(low) / (
            1 - discount + discount * np.exp(low)
        )
        middle = np.clip(np.rint(1 + mean), 2, customers - 1)
        step = np.ceil(np.sqrt(np.maximum(variance, 1)))
        return np.clip([middle - step, middle, middle + step], 1, customers)

    def draw_crowded(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Rejection-sample one chain's table counts, in time independent of the customer count.

        The distribution is log-concave (Kurtz, 1972), so each chord bounds it from above outside
        the chord's endpoints. Two chords that meet near the mean give an envelope of four geometric
        segments.
        """

        def log_mass(indices: np.ndarray, tables: np.ndarray) -> np.ndarray:
            return self.log_stirling(customers[indices], tables) + tables * np.log(
                weights[indices]
            )

        pending, samples = np.arange(len(customers)), np.zeros(len(customers), np.int64)
        left, middle, right = points = self._bulk(customers, weights)
        log_masses = np.array([log_mass(pending, point) for point in points])
        left_slope, right_slope = np.diff(log_masses, axis=0) / np.diff(points, axis=0)
        slopes = np.array([left_slope, right_slope, left_slope, right_slope])
        bounds = np.array([0 * left, left, middle, right - 1, customers])
        sizes = np.diff(bounds, axis=0)
        decays = -np.maximum(np.abs(slopes), 1e-300)
        modes = np.where(slopes > 0, bounds[1:], bounds[:-1] + 1)
        with np.errstate(divide="ignore"):
            log_areas = np.log(np.expm1(decays * sizes) / np.expm1(decays))
        log_areas += slopes * (modes - middle)

        while len(pending):
            segment = (
                log_areas[:, pending] + rng.gumbel(size=(4, len(pending)))
            ).argmax(0), pending
            scaled_uniforms = rng.random(len(pending)) * np.expm1(
                decays[segment] * sizes[segment]
            )
            offsets = np.minimum(
                np.log1p(scaled_uniforms) // decays[segment], sizes[segment] - 1
            )
            samples[pending] = tables = modes[segment] + np.where(
                slopes[segment] > 0, -offsets, offsets
            )
            log_envelope = log_masses[1, pending] + slopes[segment] * (
                tables - middle[pending]
            )
            log_gap = log_envelope - log_mass(pending, tables)
            pending = pending[log_gap > rng.exponential(size=len(pending))]
        return samples
