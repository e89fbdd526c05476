"""Declared quality rules ("expectations") on a table's rows.

A rule is a named boolean predicate with an action: ``warn`` rules keep every
row and only count, ``drop`` rules remove the rows that fail. A null
predicate counts as a failure. Counts come either from a lazy report
DataFrame (one aggregate pass) or from an ``Observation`` attached to a write,
so recording them never costs an extra scan of the data being written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

WARN, DROP = "warn", "drop"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str  # a SQL boolean expression over the table's columns
    action: str = WARN

    def column(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def passed_expr(rule: Rule) -> Column:
    return F.count_if(rule.column()).alias(f"{rule.name}__passed")


def rule_counts(df: DataFrame, rules: list[Rule], table_name: str) -> DataFrame:
    """One row per rule: ``table_name, rule, action, passed, failed``.

    All rules are counted in a single aggregate pass with partial
    aggregation, so the cost is one scan whatever the number of rules.
    """
    totals = df.agg(F.count(F.lit(1)).alias("__rows"), *[passed_expr(r) for r in rules])
    per_rule = [
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"{r.name}__passed").alias("passed"))
        for r in rules
    ]
    return (totals
            .select(F.col("__rows"), F.explode(F.array(*per_rule)).alias("r"))
            .select(F.lit(table_name).alias("table_name"),
                    F.col("r.rule").alias("rule"),
                    F.col("r.action").alias("action"),
                    F.col("r.passed").cast("bigint").alias("passed"),
                    (F.col("__rows") - F.col("r.passed")).cast("bigint").alias("failed")))


def observe_rules(df: DataFrame, rules: list[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach rule counting to ``df``; the counts are ready after its first action."""
    observation = Observation(name)
    observed = df.observe(observation, F.count(F.lit(1)).alias("__rows"),
                          *[passed_expr(r) for r in rules])
    return observed, observation


def observation_rows(observation: Observation, rules: list[Rule], table_name: str) -> list[tuple]:
    """Turn a filled observation into ``(table_name, rule, action, passed, failed)`` tuples."""
    values = observation.get
    rows = int(values["__rows"])
    out = []
    for r in rules:
        passed = int(values[f"{r.name}__passed"])
        out.append((table_name, r.name, r.action, passed, rows - passed))
    return out


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep only rows that pass every ``drop`` rule."""
    drops = [r for r in rules if r.action == DROP]
    for rule in drops:
        df = df.filter(rule.column())
    return df
