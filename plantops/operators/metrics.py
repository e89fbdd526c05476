"""Named measures over the gold tables ("metric views").

A metric view names a source table, its dimensions and its measures (an
aggregate each). A query picks measures and a grain; the measures are
evaluated after the filters and dimension joins, grouped by the requested
dimensions. A measure wrapped in a second aggregate (``AVG`` of a measure)
is evaluated at the view's full grain first and then aggregated again, which
for the gold views (one source row per cell) equals the plain measure and for
the prediction view gives a mean of per-cell means.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    name: str
    kind: str            # avg | sum | count | count_if
    expr: str | None = None

    def aggregate(self) -> Column:
        if self.kind == "avg":
            return F.avg(F.expr(self.expr))
        if self.kind == "sum":
            return F.sum(F.expr(self.expr))
        if self.kind == "count":
            return F.count(F.lit(1))
        if self.kind == "count_if":
            return F.count_if(F.coalesce(F.expr(self.expr), F.lit(False)))
        raise ValueError(f"unknown measure kind {self.kind!r}")

    def aggregate_sql(self) -> str:
        if self.kind == "count":
            return "COUNT(1)"
        if self.kind == "count_if":
            return f"COUNT_IF(COALESCE({self.expr}, FALSE))"
        return f"{self.kind.upper()}({self.expr})"

    def single_row_sql(self) -> str:
        if self.kind in ("avg", "sum"):
            return self.expr
        if self.kind == "count":
            return "CAST(1 AS BIGINT)"
        return f"CAST(COALESCE({self.expr}, FALSE) AS BIGINT)"

    def single_row(self) -> Column:
        """The measure's value over a group of exactly one row."""
        if self.kind in ("avg", "sum"):
            return F.expr(self.expr)
        if self.kind == "count":
            return F.lit(1).cast("bigint")
        return F.coalesce(F.expr(self.expr), F.lit(False)).cast("bigint")


@dataclass(frozen=True)
class MetricView:
    name: str
    source: str
    dimensions: tuple
    measures: tuple
    unique_grain: bool = True   # the source holds one row per full-grain cell

    def select_sql(self, table: str) -> str:
        """SQL of the view's rows at full grain with every measure, over ``table``."""
        dims = ", ".join(f"`{d}`" for d in self.dimensions)
        if self.unique_grain:
            values = ", ".join(f"{m.single_row_sql()} AS `{m.name}`" for m in self.measures)
            return f"SELECT {dims}, {values} FROM {table}"
        values = ", ".join(f"{m.aggregate_sql()} AS `{m.name}`" for m in self.measures)
        return f"SELECT {dims}, {values} FROM {table} GROUP BY {dims}"

    def measure(self, name: str) -> Measure:
        for m in self.measures:
            if m.name == name:
                return m
        raise KeyError(f"{self.name} has no measure {name!r}")


MV_PLANT_OEE = MetricView(
    "mv_plant_oee", "gold_plant_oee",
    ("plant_id", "work_center_id", "product_id", "date", "week"),
    (Measure("OEE %", "avg", "oee_pct"),
     Measure("Availability %", "avg", "availability_pct"),
     Measure("Downtime min", "sum", "downtime_min"),
     Measure("Throughput qty", "sum", "throughput_qty")))

MV_ON_TIME_DELIVERY = MetricView(
    "mv_on_time_delivery", "gold_on_time_delivery",
    ("plant_id", "customer_id", "product_family", "date"),
    (Measure("On-time %", "avg", "on_time_pct"),
     Measure("Total shipments", "sum", "total_shipments"),
     Measure("On-time count", "sum", "on_time_count")))

MV_PLANT_MARGIN = MetricView(
    "mv_plant_margin", "gold_plant_margin",
    ("plant_id", "product_id", "customer_id", "date"),
    (Measure("Margin %", "avg", "margin_pct"),
     Measure("Revenue", "sum", "revenue"),
     Measure("Cost", "sum", "cost")))

MV_DELIVERY_RISK = MetricView(
    "mv_delivery_risk", "ml_delivery_risk_predictions",
    ("plant_id", "customer_id", "date"),
    (Measure("Avg late probability", "avg", "probability"),
     Measure("High-risk count", "count_if", "probability >= 0.5"),
     Measure("Shipments scored", "count")),
    unique_grain=False)

METRIC_VIEWS = (MV_PLANT_OEE, MV_ON_TIME_DELIVERY, MV_PLANT_MARGIN, MV_DELIVERY_RISK)


@dataclass(frozen=True)
class DimensionJoin:
    """An inner equi-join from the source to a dimension table, bringing attributes along."""
    table: DataFrame
    key: str
    attributes: tuple


def join_dimensions(source: DataFrame, joins) -> DataFrame:
    for j in joins:
        source = source.join(j.table.select(j.key, *j.attributes), j.key, "inner")
    return source


def _prepare(source: DataFrame, where: Column | None, joins) -> DataFrame:
    return join_dimensions(source if where is None else source.filter(where), joins)


def query_metrics(source: DataFrame, view: MetricView, measures, by, where: Column | None = None,
                  joins=(), aliases: dict | None = None) -> DataFrame:
    """Evaluate ``measures`` of ``view`` grouped by ``by``, after ``where`` and ``joins``."""
    aliases = aliases or {}
    df = _prepare(source, where, joins)
    aggs = [view.measure(m).aggregate().alias(aliases.get(m, m)) for m in measures]
    return df.groupBy(*by).agg(*aggs)


def full_grain(source: DataFrame, view: MetricView, measures, where: Column | None = None) -> DataFrame:
    """Measures at the view's full grain: one row per distinct dimension combination."""
    df = source if where is None else source.filter(where)
    if view.unique_grain:
        # One source row per cell already: no regrouping, no shuffle.
        return df.select(*view.dimensions, *[view.measure(m).single_row().alias(m) for m in measures])
    return df.groupBy(*view.dimensions).agg(*[view.measure(m).aggregate().alias(m) for m in measures])


def reaggregate_metrics(source: DataFrame, view: MetricView, measure: str, outer: str, by,
                        where: Column | None = None, joins=(), alias: str | None = None) -> DataFrame:
    """``outer`` (``avg`` or ``sum``) of a measure first evaluated at the view's full grain."""
    cells = full_grain(source, view, [measure], where)
    cells = _prepare(cells, None, joins)
    agg = F.avg(measure) if outer == "avg" else F.sum(measure)
    return cells.groupBy(*by).agg(agg.alias(alias or measure))
