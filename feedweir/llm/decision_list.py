"""Decision lists: ordered rules, each a conjunction of thresholds, learned by sequential covering.

Based on Cohen, "Fast Effective Rule Induction" (1995). Each rule is grown on two thirds of the
examples not covered by an earlier rule, and pruned on the remaining third.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MAX_RULES, MAX_CONDITIONS = 24, 4

# Description length of one condition. A rule that gains fewer bits than it costs is fitting noise.
CONDITION_BITS = 8


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class TrainingExamples:
    """Feature values with binary labels and sample weights."""

    features: Mapping[str, np.ndarray]
    positive: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> TrainingExamples:
        features = {name: values[mask] for name, values in self.features.items()}
        return TrainingExamples(features, self.positive[mask], self.weights[mask])

    def covered_by(self, rule: Rule | Condition) -> TrainingExamples:
        return self.where(rule.holds(self.features))

    def precision(self) -> float:
        total = self.weights.sum()
        return self.weights[self.positive].sum() / total if total else 0.0


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(examples: TrainingExamples, min_precision: float) -> list[Rule]:
    """Learn rules until the next has low precision or too little information gain for its size."""
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rank_in_class = np.where(
            examples.positive, examples.positive.cumsum(), (~examples.positive).cumsum()
        )
        is_holdout = rank_in_class % 3 == 0
        if not (conditions := _grow_rule(examples.where(~is_holdout))):
            break
        rule = _prune_rule(conditions, examples.where(is_holdout))
        covered = examples.covered_by(rule)
        gain_bits = covered.positive.sum() * np.log2(
            covered.precision() / examples.precision()
        )
        if covered.precision() < min_precision or gain_bits < CONDITION_BITS * len(
            rule.conditions
        ):
            break
        rules.append(rule)
        examples = examples.where(~rule.holds(examples.features))
    return rules


def _grow_rule(examples: TrainingExamples) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no negative example is covered."""
    conditions: list[Condition] = []
    while (
        0 < examples.positive.sum() < len(examples.positive)
        and len(conditions) < MAX_CONDITIONS
    ):
        splits = [
            split
            for name in examples.features
            for split in _find_best_splits(examples, name)
        ]
        if not splits:
            break
        conditions.append(max(splits, key=operator.itemgetter(0))[1])
        examples = examples.covered_by(conditions[-1])
    return tuple(conditions)


def _find_best_splits(
    examples: TrainingExamples, feature: str
) -> list[tuple[tuple[float, float], Condition]]:
    """Return a feature's best upper and lower bounds with their (gain, margin), if gain > 0.

    Each threshold is the midpoint of two adjacent values. The margin is their distance in standard
    deviations, and breaks ties between splits of equal gain.
    """
    values, ranks = np.unique(examples.features[feature], return_inverse=True)
    if len(values) < 2:
        return []
    positive_counts = np.bincount(ranks, examples.weights * examples.positive)
    counts = np.array([positive_counts, np.bincount(ranks, examples.weights)])
    left_counts = counts.cumsum(axis=1)[:, :-1]
    right_counts = counts[:, ::-1].cumsum(axis=1)[:, -2::-1]
    splits = []
    for above, (positives, covered) in ((False, left_counts), (True, right_counts)):
        gains = positives * np.log(
            np.maximum(positives, 1e-12) / covered / examples.precision()
        )
        best_idx = int(gains.argmax())
        low, high = values[best_idx : best_idx + 2]
        if (gain := round(gains[best_idx], 6)) > 0:
            score = gain, (high - low) / examples.features[feature].std()
            splits.append((score, Condition(feature, above, float((low + high) / 2))))
    return splits


def _prune_rule(conditions: tuple[Condition, ...], holdout: TrainingExamples) -> Rule:
    """Return the shortest rule prefix with the highest precision on `holdout`.

    Keep the full rule if that prefix covers no positive holdout example.
    """
    prefixes = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    best_rule = max(prefixes, key=lambda rule: holdout.covered_by(rule).precision())
    return best_rule if holdout.covered_by(best_rule).positive.any() else prefixes[-1]
