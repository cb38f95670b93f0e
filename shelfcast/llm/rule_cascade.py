"""A short-circuit cascade of SQL rules, ordered by how many rows each rejects per unit of cost."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.llm.corpus import sql_literal

# Minimum rule cost as a fraction of the sample scan time. Anything lower is measurement noise.
MIN_MEASURABLE_COST = 0.05


@dataclass(frozen=True)
class Rule:
    """Rejects rows for which the SQL predicate ``rejects`` is true. A null result passes."""

    name: str
    rejects: str


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its cost and selectivity measured on the sample."""

    rule: Rule
    seconds: float
    selectivity: float
    """The fraction of rows reaching this step that it rejects."""


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order. The order never changes which rows pass."""

    steps: tuple[CascadeStep, ...]

    @classmethod
    def fit(cls, sample: DataFrame, rules: Sequence[Rule]) -> "Cascade":
        """Order rules by timing each on a materialized sample and counting overlapping rejections."""
        predicates = ", ".join(f"coalesce({rule.rejects}, false)" for rule in rules)
        outcomes = (
            sample.selectExpr(f"array({predicates}) AS verdicts")
            .groupBy("verdicts")
            .count()
        )
        counts = {tuple(outcome): n_rows for outcome, n_rows in outcomes.collect()}
        scan_seconds = _time_condition(sample, "true")
        min_cost = MIN_MEASURABLE_COST * scan_seconds
        costs = [
            max(_time_condition(sample, rule.rejects) - scan_seconds, min_cost)
            for rule in rules
        ]
        return cls.ordered(rules, costs, counts)

    @classmethod
    def ordered(
        cls,
        rules: Sequence[Rule],
        costs: Sequence[float],
        counts: Mapping[tuple[bool, ...], int],
    ) -> "Cascade":
        """Greedily order rules by the number of remaining rows rejected per unit of cost.

        ``counts`` maps each combination of rule outcomes to its row count. Ties go to the cheaper
        rule, so rules that reject no additional rows come last, cheapest first.
        """
        remaining, steps = list(range(len(rules))), []
        while remaining:
            n_rejected = {
                i: sum(n for outcome, n in counts.items() if outcome[i])
                for i in remaining
            }
            best = max(remaining, key=lambda i: (n_rejected[i] / costs[i], -costs[i]))
            selectivity = n_rejected[best] / max(sum(counts.values()), 1)
            steps.append(CascadeStep(rules[best], costs[best], selectivity))
            counts = {outcome: n for outcome, n in counts.items() if not outcome[best]}
            remaining.remove(best)
        return cls(tuple(steps))

    def first_rejection(self) -> str:
        """Build SQL returning the first rejecting rule's name, or null. Later rules are skipped."""
        cases = (
            f"WHEN {step.rule.rejects} THEN {sql_literal(step.rule.name)}"
            for step in self.steps
        )
        return f"CASE {' '.join(cases)} END" if self.steps else "CAST(NULL AS STRING)"


def _time_condition(sample: DataFrame, condition: str) -> float:
    writer = (
        sample.selectExpr("*", f"{condition} AS verdict")
        .write.format("noop")
        .mode("append")
    )
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time
