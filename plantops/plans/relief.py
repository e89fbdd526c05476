"""Moves production hours from plants over capacity to plants with room for the same products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.plans.layers import Layers
from plantops.sources.lake import cut_lineage

LEAST = 1e-7  # hours below this are rounding
MOVES = "week date, product_id string, from_plant string, to_plant string, hours double"


def relieve_overloaded_plants(L: Layers) -> DataFrame:
    """The fewest hours to move each week so that as little as possible stays above capacity.

    Hours are summed per week, plant and product before a week is planned, so what one
    task holds is bounded by the number of plants and products, not by the forecasts.
    """
    amount = lambda column: F.sum(F.greatest(F.coalesce(column, F.lit(0.0)), F.lit(0.0)))
    plants = L.dimension("plant").select("plant_id")
    cells = cut_lineage(
        L.silver("planner_forecasts").join(plants, "plant_id", "left_semi")
        .groupBy(F.to_date(F.date_trunc("week", "date")).alias("week"), "plant_id", "product_id")
        .agg(amount("planned_hrs").alias("hours"), amount("capacity_hrs").alias("capacity")))
    spare = cells.groupBy("week", "plant_id").agg((F.sum("capacity") - F.sum("hours")).alias("spare"))
    busy = spare.where(F.col("spare") < -LEAST).select("week").distinct()

    planned = cells.where("product_id is not null and hours > 0").select("week", "plant_id", "product_id", "hours")
    makers = planned.select("plant_id", "product_id").distinct()
    possible = (planned.select("week", "product_id").distinct().join(makers, "product_id")
                .join(planned, ["week", "plant_id", "product_id"], "left"))
    rows = possible.select("week", "plant_id", "product_id", F.coalesce("hours", F.lit(0.0)).alias("hours"),
                           F.lit(None).cast("double").alias("spare"))
    rows = rows.unionByName(spare, allowMissingColumns=True).join(busy, "week", "left_semi")
    return rows.groupBy("week").applyInPandas(_plan_week, MOVES)


def _plan_week(rows: pd.DataFrame) -> pd.DataFrame:
    plants = rows[rows["product_id"].isna()].sort_values("plant_id")
    made = rows[rows["product_id"].notna() & rows["plant_id"].isin(plants["plant_id"])]
    names, products = plants["plant_id"].to_numpy(), np.unique(made["product_id"].to_numpy(str))
    at = np.searchsorted(names.astype(str), made["plant_id"].to_numpy(str)), np.searchsorted(
        products, made["product_id"].to_numpy(str))
    hours, makes = np.zeros((len(names), len(products))), np.zeros((len(names), len(products)), bool)
    hours[at], makes[at] = made["hours"], True
    moved = cheapest_relief(hours, makes, plants["spare"].to_numpy())
    moves = [(rows["week"].iloc[0], products[p], names[i], names[j], amount)
             for p in range(len(products)) for i, j, amount in _pairs(moved[:, p])]
    return pd.DataFrame(moves, columns=["week", "product_id", "from_plant", "to_plant", "hours"])


def cheapest_relief(hours: np.ndarray, makes: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Hours that each plant (row) gives away of each product (column), negative where it takes them.

    This is a flow of least cost. The shortest chain of moves from an overloaded plant to
    one with room is filled, then the next; a chain may pass through full plants that hand
    on other products, and may take back earlier moves.
    """
    given = np.zeros_like(hours)
    over, room = np.maximum(-spare, 0), np.maximum(spare, 0)
    while hours.size:
        # Giving more costs a move, giving back what was taken nothing; taking back what was given saves one.
        give = np.where(given < -LEAST, 0.0, np.where(hours - np.maximum(given, 0) > LEAST, 1.0, np.inf))
        take = np.where(given > LEAST, -1.0, np.where(makes, 0.0, np.inf))
        to_plant = np.where(over > LEAST, 0.0, np.inf)
        to_product = np.full(hours.shape[1], np.inf)
        giver, taken = np.zeros(len(to_product), int), np.full(len(to_plant), -1)
        while True:
            costs = to_plant[:, None] + give
            shorter = costs.min(axis=0) < to_product
            to_product[shorter], giver[shorter] = costs.min(axis=0)[shorter], costs.argmin(axis=0)[shorter]
            costs = to_product + take
            shorter = costs.min(axis=1) < to_plant
            if not shorter.any():
                break
            to_plant[shorter], taken[shorter] = costs.min(axis=1)[shorter], costs.argmin(axis=1)[shorter]
        end = np.where(room > LEAST, to_plant, np.inf).argmin()
        if room[end] <= LEAST or np.isinf(to_plant[end]):
            break
        chain, plant, most = [], end, room[end]
        while taken[plant] >= 0:
            product = taken[plant]
            source = giver[product]
            chain.append((source, plant, product))
            if given[plant, product] > LEAST:
                most = min(most, given[plant, product])
            limit = -given[source, product] if given[source, product] < -LEAST else (
                hours[source, product] - max(given[source, product], 0))
            most, plant = min(most, limit), source
        most = min(most, over[plant])
        for source, target, product in chain:
            given[source, product] += most
            given[target, product] -= most
        over[plant] -= most
        room[end] -= most
    return given


def _pairs(given: np.ndarray) -> list[tuple[int, int, float]]:
    """``from, to, hours`` that add up to what each plant gives (above 0) and takes (below 0)."""
    left, moves = given.copy(), []
    takers = iter(np.flatnonzero(given < -LEAST))
    taker = next(takers, None)
    for giver in np.flatnonzero(given > LEAST):
        while taker is not None and left[giver] > LEAST:
            amount = min(left[giver], -left[taker])
            moves.append((giver, taker, amount))
            left[giver] -= amount
            left[taker] += amount
            if left[taker] >= -LEAST:
                taker = next(takers, None)
    return moves
