"""Why and when KPIs moved: the members behind a change, and dates of lasting shifts."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.operators.gold import with_layers
from plantops.plans.layers import Layers

# Each KPI's gold table, its value there and the dimensions that explain it.
KPIS = {
    "oee": ("gold_plant_oee", "oee_pct", ("plant_id", "product_id")),
    "on_time_delivery": ("gold_on_time_delivery", "on_time_pct", ("plant_id", "customer_id", "product_family")),
    "margin": ("gold_plant_margin", "margin_pct", ("plant_id", "product_id", "customer_id")),
}
PERIOD_MONTHS = {"month": 1, "quarter": 3}


def kpi_change_drivers(L: Layers, period: str = "month") -> DataFrame:
    """Each period's KPI change divided among plants, products and customers.

    A member's rate effect is how its own mean moved, its mix effect how its share of
    the values did; a dimension's effects add up to the change of the KPI. Values are
    carried as sums and counts, so only one row a member and period is compared.
    """
    if period not in PERIOD_MONTHS:
        raise ValueError(f"unknown period {period!r}")
    parts = []
    for kpi, (table, rate, dimensions) in KPIS.items():
        cells = L.gold(table).where(F.col(rate).isNotNull()).groupBy(
            F.trunc("date", period).alias("period_start"), *dimensions).agg(F.sum(rate).alias("s"), F.count(rate).alias("n"))
        # The member without a dimension is the whole KPI.
        members = F.array(*[F.struct(F.lit(name).alias("dimension"), member.alias("member")) for name, member in
                            [(None, F.lit(None).cast("string")), *[(d, F.col(d)) for d in dimensions]]])
        parts.append(cells.select(F.lit(kpi).alias("kpi"), "period_start", "s", "n", F.inline(members)))
    key = ["kpi", "period_start", "dimension", "member"]
    sums = reduce(DataFrame.union, parts).groupBy(*key).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    # Every row is the later side of its own period and the earlier side of the next.
    sides = F.array(
        F.struct(F.col("period_start"), F.lit(0.0).alias("s0"), F.lit(0).cast("long").alias("n0"), F.col("s").alias("s1"), F.col("n").alias("n1")),
        F.struct(F.add_months("period_start", PERIOD_MONTHS[period]).alias("period_start"), F.col("s").alias("s0"), F.col("n").alias("n0"),
                 F.lit(0.0).alias("s1"), F.lit(0).cast("long").alias("n1")))
    compared = (sums.select("kpi", "dimension", "member", F.inline(sides)).groupBy(*key)
                .agg(*[F.sum(c).alias(c) for c in ("s0", "n0", "s1", "n1")]))
    whole = compared.where("dimension is null and n0 > 0 and n1 > 0").select(
        "kpi", "period_start", (F.col("s0") / F.col("n0")).alias("_m0"), (F.col("s1") / F.col("n1")).alias("_m1"),
        F.col("n0").alias("_n0"), F.col("n1").alias("_n1"))
    mean = lambda side, other: F.coalesce(F.try_divide(f"s{side}", f"n{side}"), F.try_divide(f"s{other}", f"n{other}"))
    m0, m1 = mean(0, 1), mean(1, 0)
    w0, w1 = F.col("n0") / F.col("_n0"), F.col("n1") / F.col("_n1")
    return (compared.where("dimension is not null").join(whole, ["kpi", "period_start"])
            .select(*key, F.round((w0 + w1) / 2 * (m1 - m0), 6).alias("rate_effect"),
                    F.round((w1 - w0) * (m0 + m1 - F.col("_m0") - F.col("_m1")) / 2, 6).alias("mix_effect"),
                    F.round(F.col("_m1") - F.col("_m0"), 6).alias("kpi_change")))


def segment_starts(values: np.ndarray, shortest: int = 14, strictness: float = 3.0) -> list[int]:
    """Where the levels of a series begin: the cuts with the least squared error plus penalty.

    Every cut costs ``strictness * ln(n)`` times the series' day-to-day variance. Equal
    sums go to the fewest cuts. Exact, by dynamic programming over the ends of segments.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    penalty = strictness * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    slack = 1e-10 * squares[-1]
    cost, cuts, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -penalty, -1
    for end in range(shortest, n + 1):
        start = np.r_[0, shortest:end - shortest + 1] if end >= 2 * shortest else np.zeros(1, int)
        error = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        sums = cost[start] + np.maximum(error, 0) + penalty
        least = np.flatnonzero(sums <= sums.min() + slack)
        chosen = start[least[np.argmin(cuts[start[least]])]]
        cost[end], cuts[end], before[end] = sums[start == chosen][0], cuts[chosen] + 1, chosen
    starts = [n]
    while starts[-1]:
        starts.append(int(before[starts[-1]]))
    return starts[:0:-1]


def kpi_level_shifts(L: Layers) -> DataFrame:
    """The lasting levels of each plant's OEE, on-time rate and margin, and how far each is from the one before.

    A series has one value a day, so a task holds one plant's days, however many facts there are.
    """
    series = reduce(DataFrame.union, [
        L.gold(table).where(F.col(rate).isNotNull()).groupBy("plant_id", "date").agg(F.round(F.avg(rate), 6).alias("value"))
        .select(F.lit(kpi).alias("kpi"), "plant_id", "date", "value") for kpi, (table, rate, _) in KPIS.items()])

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        values, dates = days["value"].to_numpy(), days["date"].to_numpy()
        starts = segment_starts(values)
        ends = [*starts[1:], len(values)]
        means = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "kpi": days["kpi"].iloc[0], "plant_id": days["plant_id"].iloc[0], "start_date": dates[starts],
            "end_date": dates[np.array(ends) - 1], "days": np.diff([*starts, len(values)]), "level_pct": means,
            "shift_pct": np.diff(means, prepend=np.nan)})

    return series.groupBy("kpi", "plant_id").applyInPandas(
        levels, "kpi string, plant_id string, start_date date, end_date date, days bigint, level_pct double, shift_pct double")


def _drivers_sql(kpi: str, table: str, rate: str, dimension: str) -> str:
    """One KPI and dimension, each period joined to the one before it."""
    cells = f"(SELECT CAST(date_trunc('month', date) AS DATE) AS p, {dimension} AS k, {rate} AS v FROM {table} WHERE {rate} IS NOT NULL)"
    return f"""
SELECT '{kpi}' AS kpi, w.p AS period_start, '{dimension}' AS dimension, m.k AS member,
       ROUND((m.n0 / w.c0 + m.n1 / w.c1) / 2 * (COALESCE(m1, m0) - COALESCE(m0, m1)), 6) AS rate_effect,
       ROUND((m.n1 / w.c1 - m.n0 / w.c0) * (COALESCE(m0, m1) + COALESCE(m1, m0) - w.A0 - w.A1) / 2, 6) AS mix_effect,
       ROUND(w.A1 - w.A0, 6) AS kpi_change
FROM (SELECT b.p, a.A AS A0, b.A AS A1, a.N AS c0, b.N AS c1
      FROM (SELECT p, AVG(v) AS A, COUNT(*)::DOUBLE AS N FROM {cells} GROUP BY p) a
      JOIN (SELECT p, AVG(v) AS A, COUNT(*)::DOUBLE AS N FROM {cells} GROUP BY p) b ON a.p + INTERVAL 1 MONTH = b.p) w
JOIN (SELECT p, k, AVG(v) FILTER (later = 0) AS m0, AVG(v) FILTER (later = 1) AS m1,
             COUNT(*) FILTER (later = 0) AS n0, COUNT(*) FILTER (later = 1) AS n1
      FROM (SELECT p, k, v, 1 AS later FROM {cells}
            UNION ALL SELECT CAST(p + INTERVAL 1 MONTH AS DATE), k, v, 0 FROM {cells}) GROUP BY p, k) m ON m.p = w.p"""


KPI_CHANGE_DRIVERS_SQL = with_layers(
    " UNION ALL ".join(_drivers_sql(kpi, table, rate, d) for kpi, (table, rate, dims) in KPIS.items() for d in dims),
    gold=[table for table, _, _ in KPIS.values()])
