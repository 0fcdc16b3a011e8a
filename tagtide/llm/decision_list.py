"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]

_PRUNING_FOLDS = 3
_MAX_FAILURES = 3


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the predicate on NumPy arrays, or build it as a Spark expression."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def describe_rule(rule: Rule) -> str:
    """Format a rule as a human-readable string."""
    return " and ".join(map(str, rule))


def covers(rule: Rule, features: Features) -> np.ndarray | Column:
    """Return whether each row satisfies all conditions of a rule."""
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` that returns the description of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(covers(rule, features), describe_rule(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the positive examples, fitting each on the rows not covered by earlier rules.

    A rule is grown on two thirds of the examples until it is pure, then pruned to the prefix that scores best on the
    holdout third. It is accepted if it meets ``min_precision`` on both the holdout and all remaining examples, and
    covers at least ``min_support`` positives. Learning stops after three consecutive splits yield no such rule.
    """
    rules, failures = [], 0
    for attempt in count():
        if failures == _MAX_FAILURES or labels.sum() < min_support:
            return rules
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        held_out = (rank_in_class + attempt) % _PRUNING_FOLDS == 0
        rule = _grow_rule(_rows(features, ~held_out), labels[~held_out])
        rule = _prune_rule(rule, _rows(features, held_out), labels[held_out])

        covered = covers(rule, features) if rule else np.zeros(len(labels), bool)
        label_subsets = (labels[covered], labels[covered & held_out])
        if label_subsets[0].sum() >= min_support and all(
            len(subset) and subset.mean() >= min_precision for subset in label_subsets
        ):
            rules.append(_drop_redundant_conditions(rule))
            features = _rows(features, ~covered)
            labels = labels[~covered]
            failures = 0
        else:
            failures += 1


def _grow_rule(features: Mapping[str, np.ndarray], labels: np.ndarray) -> Rule:
    rule = ()
    while labels.any() and not labels.all():
        splits = [
            _find_best_split(name, values, labels) for name, values in features.items()
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule = (*rule, condition)
        covered = condition.holds(features)
        features, labels = _rows(features, covered), labels[covered]
    return rule


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, relative gap between adjacent values, and condition of a feature's best split."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    positives_below = np.cumsum(np.bincount(value_indices, labels))[:-1]
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positive_counts = np.stack([positives_below, labels.sum() - positives_below])
    row_counts = np.stack([rows_below, len(labels) - rows_below])
    gains = np.round(
        positive_counts
        * np.log2(np.maximum(positive_counts, 1) / row_counts / labels.mean()),
        9,
    )

    above, split_index = np.unravel_index(np.argmax(gains), gains.shape)
    low, high = unique_values[split_index : split_index + 2].tolist()
    gap = (high - low) / (abs(high) + abs(low))
    return (
        gains[above, split_index],
        gap,
        Condition(name, bool(above), (low + high) / 2),
    )


def _prune_rule(
    rule: Rule, features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Rule:
    def smoothed_precision(prefix: Rule) -> float:
        covered_labels = labels[covers(prefix, features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=smoothed_precision,
        default=(),
    )


def _drop_redundant_conditions(rule: Rule) -> Rule:
    """Keep only the last condition per feature and direction, since it implies the earlier ones."""
    return tuple(
        {(condition.feature, condition.above): condition for condition in rule}.values()
    )


def _rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}
