"""Decision lists of threshold rules, learned by sequential covering (after Cohen, ICML 1995)."""

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return functools.reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE WHEN expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _find_best_condition(
    features: Features, target: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on the masked rows; ties go to the widest gap."""
    log_prior = np.log2(target[mask].mean())
    best_condition, best_score = None, (1e-9, 0.0)
    for name, column in features.items():
        values, inverse = np.unique(column[mask], return_inverse=True)
        if len(values) < 2:
            continue
        cum_positives = np.cumsum(np.bincount(inverse, target[mask]))
        cum_counts = np.cumsum(np.bincount(inverse))
        counts_by_side = {
            False: (cum_positives, cum_counts),
            True: (cum_positives[-1] - cum_positives, cum_counts[-1] - cum_counts),
        }
        for above, (true_positives, num_covered) in counts_by_side.items():
            gains = true_positives[:-1] * (
                np.log2(np.maximum(true_positives[:-1], 1) / num_covered[:-1])
                - log_prior
            )
            split_index = gains.argmax()
            low, high = values[split_index : split_index + 2]
            score = (gains[split_index], (high - low) / (values[-1] - values[0]))
            if score > best_score:
                best_condition = Condition(name, above, float((low + high) / 2))
                best_score = score
    return best_condition


def _grow_rule(
    features: Features, target: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    conditions = []
    while target[mask].any() and (
        condition := _find_best_condition(features, target, mask)
    ):
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return conditions


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    target: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on the held-out rows."""

    def smoothed_precision(rule: Rule) -> float:
        covered_targets = target[mask & rule.holds(features)]
        return (covered_targets.sum() + 1) / (len(covered_targets) + 2)

    prefixes = (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions)))
    return max(prefixes, key=smoothed_precision)


def learn_rules(
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.001,
) -> list[Rule]:
    """Learn an ordered list of rules that match the examples whose ``target`` is true.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the
    other third. It is accepted if it reaches ``min_precision`` and its true positives number at
    least two and at least ``min_support`` of all examples. Single-class input yields no rules.
    """
    rules, uncovered = [], np.ones(len(target), bool)
    while True:
        rank_in_class = np.where(
            target, np.cumsum(uncovered & target), np.cumsum(uncovered & ~target)
        )
        prune_mask = uncovered & (rank_in_class % 3 == 0)
        if not (conditions := _grow_rule(features, target, uncovered & ~prune_mask)):
            return rules
        rule = _prune_rule(conditions, features, target, prune_mask)
        covered_targets = target[uncovered & rule.holds(features)]
        if (
            covered_targets.sum() < max(2, min_support * len(target))
            or covered_targets.mean() < min_precision
        ):
            return rules
        rules.append(rule)
        uncovered &= ~rule.holds(features)
