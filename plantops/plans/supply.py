"""Supplier dependence and repairs of the ids that tie the feeds to their masters."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantops.operators.gold import with_layers
from plantops.plans.layers import Layers
from plantops.schemas import BRONZE, DIMENSIONS, FACT_FEEDS

# Id columns of the facts and the masters they refer to.
MASTERS = {f"{name.removeprefix('dim_')}_id": name for name in DIMENSIONS}


def supplier_failure_reach(L: Layers) -> DataFrame:
    """The customers that a supplier's failure would hit, and how much of their quantity depends on it.

    A supplier stands behind a plant's shipments of a product with its share of what was
    received there. Both feeds are summed per plant and product before they meet.
    """
    quantity = lambda column: F.sum(F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)).cast("long"))
    place = ["plant_id", "product_id"]
    received = L.silver("material_availability").groupBy(*place, "supplier_id").agg(quantity("received_qty").alias("received"))
    total = received.groupBy(*place).agg(F.sum("received").alias("total"))
    shares = received.where("supplier_id is not null and received > 0").join(total, place).select(
        *place, "supplier_id", (F.col("received") / F.col("total")).alias("share"))
    shipped = L.silver("shipments").groupBy(*place, "customer_id").agg(quantity("qty").alias("shipped"))
    whole = shipped.groupBy(F.col("customer_id").alias("_customer")).agg(F.sum("shipped").alias("whole"))
    reach = shipped.where("shipped > 0").join(shares, place).groupBy("supplier_id", "customer_id").agg(
        F.sum(F.col("shipped") * F.col("share")).alias("exposed_qty"),
        F.countDistinct("plant_id").alias("plants"), F.countDistinct("product_id").alias("products"))
    return reach.join(whole, F.col("customer_id").eqNullSafe(F.col("_customer"))).select(
        "supplier_id", "customer_id", "exposed_qty", (100 * F.col("exposed_qty") / F.col("whole")).alias("exposed_pct"),
        "plants", "products")


def demand_forecast(L: Layers, first_month: dt.date | None = None) -> DataFrame:
    """The quantity to expect per product in the three months from ``first_month`` (default: after the latest order).

    Two forecasts are mixed by how well each fits the last twelve months: their mean, and
    the same month a year earlier plus the change in the yearly mean. The second needs
    two years of orders; it follows trends and seasons, the first withstands chance.
    """
    orders = L.silver("production_orders")
    if first_month is None:
        first = F.add_months(F.trunc(F.max("date"), "month"), 1)
    else:
        first = F.trunc(F.lit(first_month).cast("date"), "month")
        orders = orders.where(F.col("date") < first)
    span = orders.agg(first.alias("first"), F.min("date").alias("since")).first()
    if span.since is None:
        return L.spark.createDataFrame([], "product_id string, month date, forecast_qty double")
    first = F.lit(span.first)
    # Places 0 to 23 are the months before the first one, oldest first.
    place = 24 - F.months_between(first, F.trunc("date", "month")).cast("int")
    quantity = F.coalesce(F.col("order_qty"), F.lit(0)).cast("double")
    months = (orders.where("product_id is not null").groupBy("product_id")
              .agg(*[F.coalesce(F.sum(F.when(place == m, quantity)), F.lit(0.0)).alias(f"m{m}") for m in range(24)]))
    total = lambda values: reduce(lambda a, b: a + b, values)
    earlier, latest = [F.col(f"m{m}") for m in range(12)], [F.col(f"m{m}") for m in range(12, 24)]
    level = months.withColumns({"mean": total(latest) / 12, "change": (total(latest) - total(earlier)) / 12})
    fits = level.withColumns({
        "flat": total([F.pow(now - F.col("mean"), F.lit(2)) for now in latest]),
        "yearly": total([F.pow(now - before - F.col("change"), F.lit(2)) for before, now in zip(earlier, latest)])})
    two_years = F.add_months(first, -23) > F.lit(span.since)
    trust = F.when(two_years, F.coalesce(F.try_divide(
        F.pow("flat", F.lit(2)), F.pow("flat", F.lit(2)) + F.pow("yearly", F.lit(2))), F.lit(0.0))).otherwise(0.0)
    expected = lambda ahead: F.greatest(F.lit(0.0), F.col("mean") + trust * (
        latest[ahead] + F.col("change") - F.col("mean")))
    return fits.select("product_id", F.inline(F.array(*[F.struct(
        F.add_months(first, ahead).alias("month"), expected(ahead).alias("forecast_qty")) for ahead in range(3)])))


def _shortened(text: Column, edits: int) -> Column:
    """``text`` and all that is left of it when up to ``edits`` characters are deleted."""
    without_one = lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(
        F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    variants = F.array(text)
    for _ in range(edits):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, without_one))))
    return variants


def id_repairs(L: Layers, max_edits: int = 1) -> DataFrame:
    """For every id of the facts that its master lacks, the master id it was most likely meant to be.

    Two ids at most ``max_edits`` apart have a common rest after that many deletions in
    each, so found ids and masters are joined on such rests and only those pairs
    are compared. Ids with several masters at the least distance stay open.
    """
    plain = lambda column: F.lower(F.trim(column))
    found = []
    for feed in FACT_FEEDS:
        columns = [c for c in BRONZE[feed].fieldNames() if c in MASTERS]
        found.append(L.silver(feed).select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("found_id")) for c in columns])))
            .where("found_id is not null").groupBy("column_name", "found_id").agg(F.count(F.lit(1)).alias("row_count")))
    ids = reduce(DataFrame.union, [L.dimension(name).select(F.lit(column).alias("column_name"), F.col(column).alias("master_id"))
                                   for column, name in MASTERS.items()]).where("master_id is not null").distinct()
    unknown = (reduce(DataFrame.union, found).groupBy("column_name", "found_id").agg(F.sum("row_count").alias("row_count"))
               .join(ids.withColumnRenamed("master_id", "found_id"), ["column_name", "found_id"], "left_anti")
               .withColumn("_plain", plain("found_id")))
    masters = ids.withColumn("_master", plain("master_id"))
    # An id much longer or shorter than any master has no match, and possibly very many rests.
    length = masters.groupBy("column_name").agg(F.min(F.length("_master")).alias("_least"), F.max(F.length("_master")).alias("_most"))
    close = unknown.join(length, "column_name").where(
        F.length("_plain").between(F.col("_least") - max_edits, F.col("_most") + max_edits))
    pairs = (close.select("column_name", "_plain", F.explode(_shortened(F.col("_plain"), max_edits)).alias("_rest")).distinct()
             .join(masters.withColumn("_rest", F.explode(_shortened(F.col("_master"), max_edits))), ["column_name", "_rest"])
             .select("column_name", "_plain", "master_id", F.levenshtein("_plain", "_master").alias("edits"))
             .where(F.col("edits") <= max_edits).distinct())
    best = (pairs.groupBy("column_name", "_plain", "edits").agg(F.count(F.lit(1)).alias("candidates"), F.min("master_id").alias("master_id"))
            .groupBy("column_name", "_plain").agg(F.min(F.struct("edits", "candidates", "master_id")).alias("_best")))
    return unknown.join(best, ["column_name", "_plain"], "left").select(
        "column_name", "found_id", "row_count", F.col("_best.edits").cast("int").alias("edits"),
        F.coalesce("_best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("_best.candidates") == 1, F.col("_best.master_id")).alias("master_id"))


SUPPLIER_FAILURE_REACH_SQL = with_layers("""
, received AS (SELECT plant_id, product_id, supplier_id, GREATEST(COALESCE(received_qty, 0), 0) AS q FROM silver_material_availability),
shares AS (SELECT plant_id, product_id, supplier_id, SUM(q)::DOUBLE / MIN(total) AS share
           FROM received JOIN (SELECT plant_id, product_id, SUM(q) AS total FROM received GROUP BY ALL) USING (plant_id, product_id)
           WHERE total > 0 AND supplier_id IS NOT NULL GROUP BY plant_id, product_id, supplier_id),
shipped AS (SELECT customer_id, plant_id, product_id, GREATEST(COALESCE(qty, 0), 0) AS q FROM silver_shipments)
SELECT supplier_id, r.customer_id, exposed_qty, 100.0::DOUBLE * exposed_qty / whole AS exposed_pct, plants, products
FROM (SELECT supplier_id, customer_id, SUM(q * share) AS exposed_qty, COUNT(DISTINCT plant_id) AS plants,
             COUNT(DISTINCT product_id) AS products
      FROM shipped JOIN shares USING (plant_id, product_id) WHERE q * share > 0 GROUP BY supplier_id, customer_id) r
JOIN (SELECT customer_id, SUM(q) AS whole FROM shipped GROUP BY customer_id) w ON r.customer_id IS NOT DISTINCT FROM w.customer_id""",
                                         silver=["material_availability", "shipments"])


def _unknown_ids_sql(column: str) -> str:
    """Every unknown id of one column against every id of its master."""
    feeds = [f for f in FACT_FEEDS if column in BRONZE[f].fieldNames()]
    rows = " UNION ALL ".join(f"SELECT {column} AS v FROM silver_{f}" for f in feeds)
    return f"""
SELECT '{column}' AS column_name, v AS found_id, CAST(MIN(n) AS BIGINT) AS row_count,
       CAST(CASE WHEN MIN(d) <= 1 THEN MIN(d) END AS INTEGER) AS edits,
       COUNT(*) FILTER (d <= 1 AND d = least) AS candidates,
       CASE WHEN COUNT(*) FILTER (d <= 1 AND d = least) = 1 THEN MIN(id) FILTER (d <= 1 AND d = least) END AS master_id
FROM (SELECT v, n, id, d, MIN(d) OVER (PARTITION BY v) AS least
      FROM (SELECT v, n, {column} AS id, levenshtein(lower(trim(v)), lower(trim({column}))) AS d
            FROM (SELECT v, COUNT(*) AS n FROM ({rows}) WHERE v IS NOT NULL GROUP BY v), {MASTERS[column]}
            WHERE v NOT IN (SELECT {column} FROM {MASTERS[column]})))
GROUP BY v"""


ID_REPAIRS_SQL = with_layers(" UNION ALL ".join(map(_unknown_ids_sql, MASTERS)), silver=FACT_FEEDS)
