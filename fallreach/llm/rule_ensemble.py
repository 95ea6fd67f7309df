"""A sparse ensemble of readable rules (Friedman and Popescu, 2008).

Shallow boosted trees propose the rules: the path to any node is a conjunction of thresholds. A lasso
keeps the few that matter and weighs them. The result compiles to one column expression, so applying
it takes no model object and runs in generated code.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from fallreach.llm.lasso import fit_lasso, sigmoid

_LEARNING_RATE = 0.2

# Each tree sees a random part of the examples and of the statistics, so that the trees differ.
_ROW_SAMPLE_FRACTION = 0.7
_STATISTIC_SAMPLE_FRACTION = 0.5


class Condition(NamedTuple):
    """That a statistic is `above` a threshold, or else that it is not."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Test a dictionary of arrays, or a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = dict[str, np.ndarray]


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _add_condition(rule: Rule, condition: Condition) -> Rule:
    """The rule with one more condition, which replaces any looser one on the same side of its statistic."""
    return tuple(
        sorted(
            [*(earlier for earlier in rule if earlier[:2] != condition[:2]), condition]
        )
    )


def _find_best_split(
    values: np.ndarray, errors: np.ndarray
) -> tuple[float, float, float]:
    """The squared error that the best threshold saves, the gap it lies in relative to the spread, and itself."""
    order = np.argsort(values)
    values = values[order]
    below = np.cumsum(errors[order] - errors.mean())
    cuts = np.flatnonzero(np.diff(values))
    if not len(cuts):
        return 0.0, 0.0, 0.0
    saved = below[cuts] ** 2 * len(values) / ((cuts + 1) * (len(values) - cuts - 1))
    low, high = values[cuts[saved.argmax()] :][:2]
    return (
        round(saved.max(), 9),
        (high - low) / (values[-1] - values[0]),
        float(low + high) / 2,
    )


def _iter_tree_paths(
    statistics: Statistics,
    errors: np.ndarray,
    rows: np.ndarray,
    depth: int,
    rule: Rule = (),
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree on some `rows`. Yields the path to each node, and whether that is a leaf."""
    cuts = [
        (*_find_best_split(values[rows], errors[rows]), name)
        for name, values in statistics.items()
        if depth
    ]
    saved, _, threshold, name = max(cuts, default=(0.0, 0.0, 0.0, ""))
    if rule:
        yield rule, not saved
    for above in (False, True) if saved else ():
        condition = Condition(name, above, threshold)
        below = rows[condition.holds(statistics)[rows]]
        yield from _iter_tree_paths(
            statistics, errors, below, depth - 1, _add_condition(rule, condition)
        )


def propose_rules(
    statistics: Statistics, labels: np.ndarray, trees: int, depth: int, seed: int = 0
) -> list[Rule]:
    """The distinct paths of gradient-boosted trees, the shortest first."""
    random = np.random.default_rng(seed)
    log_odds = np.zeros(len(labels))
    rules = {}
    for _ in range(trees if len(labels) else 0):
        chance = sigmoid(log_odds)
        errors = labels - chance
        variance = chance * (1 - chance)
        rows = random.permutation(len(labels))[
            : int(np.ceil(_ROW_SAMPLE_FRACTION * len(labels)))
        ]
        names = random.permutation(list(statistics))[
            : int(np.ceil(_STATISTIC_SAMPLE_FRACTION * len(statistics)))
        ].tolist()
        for rule, leaf in _iter_tree_paths(
            {name: statistics[name] for name in names}, errors, rows, depth
        ):
            rules[rule] = None
            if leaf:
                inside = _evaluate_rule(rule, statistics)
                log_odds[inside] += (
                    _LEARNING_RATE * errors[inside].sum() / (variance[inside].sum() + 1)
                )
    return sorted(rules, key=len)


def _deduplicate_rules(statistics: Statistics, rules: Sequence[Rule]) -> list[Rule]:
    """The first of the rules that divide the examples in each way."""
    found = {}
    for rule in rules:
        inside = _evaluate_rule(rule, statistics)
        found.setdefault(np.packbits(inside ^ inside[0]).tobytes(), rule)
    return list(found.values())


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of label 1 are `intercept` plus the weights of the `rules` that apply."""

    intercept: float
    rules: dict[Rule, float]

    @classmethod
    def fit(
        cls, statistics: Statistics, labels: np.ndarray, trees: int = 60, depth: int = 3
    ) -> "RuleEnsemble":
        """Learn from arrays of finite statistics, by name, and labels of 0 or 1."""
        rules = _deduplicate_rules(
            statistics, propose_rules(statistics, labels, trees, depth)
        )
        applying = np.array(
            [_evaluate_rule(rule, statistics) for rule in rules], np.float32
        )
        intercept, weights = fit_lasso(
            applying.reshape(len(rules), len(labels)).T, labels
        )
        return cls(
            intercept,
            {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
        )

    def probability(self, statistics: Column) -> Column:
        """The chance of label 1, as an expression over a struct of the statistics."""
        terms = [lit(self.intercept)]
        terms += [
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        # Adding in pairs keeps the expression shallow however many rules there are.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        strongest = sorted(self.rules.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in strongest
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])
