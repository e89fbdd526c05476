"""Publishing to the catalog: named-measure views and table descriptions.

Views and comments are catalog objects over the tables the jobs write. Tables keep
their comments when they are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from plantops.functions.dates import trailing_days
from plantops.operators.metrics import (
    METRIC_VIEWS, MV_ON_TIME_DELIVERY, MV_PLANT_MARGIN, MV_PLANT_OEE, DimensionJoin, join_dimensions, query_metrics,
)
from plantops.plans.layers import Layers
from plantops.sources.descriptions import SPECIAL_COLUMNS, TABLES
from plantops.sources.lake import Lake

# Descriptions as (table, column or None for the table, text). All other columns get
# theirs when the table enters the catalog.
TABLE_COMMENTS = [*((table, None, text) for table, text in TABLES.items()),
                  *((*column, text) for column, text in SPECIAL_COLUMNS.items())]


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_table_comments(lake: Lake, comments=TABLE_COMMENTS) -> DataFrame:
    """Set each non-empty description on an existing table; one row per entry with ``applied``."""
    spark = lake.spark
    results = []
    for table, column, comment in comments:
        applied = False
        if comment is not None and comment.strip() and lake.exists(table):
            target = lake.qualified(table)
            try:
                if column is None:
                    spark.sql(f"COMMENT ON TABLE {target} IS {_quote(comment)}")
                else:
                    spark.sql(f"ALTER TABLE {target} ALTER COLUMN `{column}` COMMENT {_quote(comment)}")
                applied = True
            except AnalysisException:
                applied = False
        results.append((table, column, comment, applied))
    return spark.createDataFrame(
        results, "table_name string, column_name string, comment string, applied boolean")


def data_dictionary(lake: Lake) -> DataFrame:
    """Every column of the published tables with its type and description in the catalog."""
    rows = []
    for name in TABLES:
        schema = lake.table(name).schema
        about = lake.spark.catalog.getTable(f"{lake.database}.{name}").description
        texts = {c.name: c.description for c in lake.spark.catalog.listColumns(f"{lake.database}.{name}")}
        rows += [(name, f.name, f.dataType.simpleString().upper(), about, texts[f.name]) for f in schema]
    return lake.spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, table_comment string, column_comment string")


def publish_metric_views(lake: Lake, views=METRIC_VIEWS) -> DataFrame:
    """Create or replace each view whose source table exists; one row per view with ``published``."""
    spark = lake.spark
    lake.ensure_database()
    results = []
    for view in views:
        published = lake.exists(view.source)
        if published:
            spark.sql(f"CREATE OR REPLACE VIEW {lake.qualified(view.name)} AS "
                      f"{view.select_sql(lake.qualified(view.source))}")
        results.append((view.name, published))
    return spark.createDataFrame(results, "view_name string, published boolean")


def metric_measures(L: Layers, as_of=None, days: int = 90, measures: dict | None = None, by=("plant_id", "plant_name"),
                    where=None) -> DataFrame:
    """Named measures at a chosen grain, last ``days`` days.

    ``measures`` maps a view's name to its measures; by default all of the OEE,
    delivery and margin views. ``by`` names dimensions of the views or attributes of
    the plant, product and customer masters, and ``where`` filters on any of them. A
    long table: ``view_name``, the dimensions, ``measure, value``. Masters are joined
    on exact ids, and only where the grain or the filter needs them.
    """
    day = L.as_of(as_of)
    views = {v.name: v for v in (MV_PLANT_OEE, MV_ON_TIME_DELIVERY, MV_PLANT_MARGIN)}
    chosen = measures or {name: [m.name for m in view.measures] for name, view in views.items()}
    parts = []
    for name, names in chosen.items():
        view = views[name]
        source = trailing_days(L.gold(view.source), days, day)
        joins = []
        for kind in ("plant", "product", "customer"):
            master, key = L.dimension(kind), f"{kind}_id"
            wanted = [c for c in master.columns if c not in view.dimensions and (c in by or (where and c in where))]
            if wanted and key in view.dimensions:
                joins.append(DimensionJoin(master, key, tuple(wanted)))
        named = join_dimensions(source, joins)
        for column, value in (where or {}).items():
            named = named.filter(F.col(column) == F.lit(value))
        wide = query_metrics(named, view, names, by)
        pairs = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(f"`{n}`").cast("double").alias("value"))
                          for n in names])
        parts.append(wide.select(F.lit(view.name).alias("view_name"), *by, F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)
