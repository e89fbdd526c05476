"""Shards of nearly equal size out of groups that must stay together.

Rows with equal texts share a hash; the hashes, in order, are the atomic groups. The
smallest capacity with which ``n_shards`` contiguous runs of groups hold everything is
found by binary search, filling each shard as far as it goes to check a capacity. Cuts
then lie as near to even spacing as that capacity allows.

The search sees one row, however many groups there are. It starts from pieces of
``2 ** FIRST_BITS`` equal ranges of the hash. Filling shards with rounded-up and
rounded-down pieces tells in which of them a cut of the true minimum can fall. Only those
are split further, until they are single groups; so the capacity found is the true minimum.

Slots number a shard's rows without gaps: bins with many rows are dealt into cells of
similar size, each cell is numbered on its own, and the cells' counts give the offsets.

Odd input: null keys and texts take part like any value. Repeated rows each get
their own slot. An empty table gives an empty result. With fewer groups than shards,
some shards stay empty. An own column named ``size``, ``text_crc32``, ``shard`` or ``slot``
gives way to the one made here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantops.llm.scratch import drop, store
from plantops.llm.sqltext import bind

HASH_BITS = 32
FIRST_BITS, STEP_BITS = 14, 6
BINS = 1 << 14


def with_sizes(docs: DataFrame, overhead: int) -> DataFrame:
    """Adds ``size`` (bytes of the text in UTF-8 plus ``overhead`` a row) and ``text_crc32``."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.withColumns({"size": (F.octet_length(data) + overhead).cast("long"), "text_crc32": F.crc32(data)})


def _reached(ends: Column, limit: Column) -> Column:
    """How many of the ascending ``ends`` are at most ``limit``, by bisection."""
    low_high = F.struct(F.lit(0).alias("low"), F.size(ends).alias("high"))

    def halve(s: Column, _: Column) -> Column:
        mid = F.shiftright(s["low"] + s["high"], 1)
        fits = F.get(ends, mid) <= limit
        done = s["low"] >= s["high"]
        return F.struct(F.when(done | ~fits, s["low"]).otherwise(mid + 1).alias("low"),
                        F.when(done | fits, s["high"]).otherwise(mid).alias("high"))

    turns = F.ceil(F.log2(F.size(ends) + F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), turns), low_high, halve, lambda s: s["low"])


def _end(ends: Column, count: Column) -> Column:
    """Where the first ``count`` pieces end."""
    return F.when(count <= 0, F.lit(0).cast("long")).otherwise(
        F.get(ends, F.least(count, F.size(ends)) - 1))


def _down(ends: Column, position: Column) -> Column:
    """The last end of a piece up to ``position``."""
    return _end(ends, _reached(ends, position))


def _up(ends: Column, position: Column) -> Column:
    """The first end of a piece from ``position`` on, or the last of all."""
    return bind(_reached(ends, position), lambda n: F.when(_end(ends, n) == position, position).otherwise(_end(ends, n + 1)))


Rounding = Callable[[Column, Column], Column]


def _filled(ends: Column, capacity: Column, n_shards: int, rounded: Rounding) -> Column:
    """Where each shard ends if all are filled in turn."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(n_shards)), F.array().cast("array<long>"), lambda done, _: F.concat(
        done, F.array(rounded(ends, F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + capacity))))


def _capacity(ends: Column, n_shards: int, rounded: Rounding = _down) -> Column:
    """The least capacity with which filling shards in turn uses at most ``n_shards``."""
    total = F.get(ends, F.size(ends) - 1)
    turns = F.sequence(F.lit(1), F.lit(n_shards))

    def fits(capacity: Column) -> Column:
        return F.aggregate(turns, F.lit(0).cast("long"), lambda at, _: rounded(ends, at + capacity)) >= total

    def halve(s: Column, _: Column) -> Column:
        return bind(F.floor((s["low"] + s["high"]) / 2).cast("long"), lambda mid: bind(fits(mid), lambda ok: F.struct(
            F.when(ok, s["low"]).otherwise(F.least(mid + 1, s["high"])).alias("low"),
            F.when(ok, mid).otherwise(s["high"]).alias("high"))))

    start = F.struct(F.floor(total / n_shards).cast("long").alias("low"), total.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), start, halve, lambda s: s["high"])


def _cuts(ends: Column, capacity: Column, n_shards: int) -> Column:
    """The ends of all shards but the last, near even spacing, none above ``capacity``."""
    total = F.get(ends, F.size(ends) - 1)

    def earliest(later: Column, _: Column) -> Column:
        # The first end of a piece from which one shard reaches the cut after it.
        first = _end(ends, _reached(ends, F.get(later, F.lit(0)) - capacity - 1) + 1)
        return F.concat(F.array(F.when(F.get(later, F.lit(0)) <= capacity, F.lit(0).cast("long")).otherwise(first)), later)

    def nearest(goal: Column) -> Column:
        return bind(_reached(ends, goal), lambda n: F.when(
            goal - _end(ends, n) <= _end(ends, n + 1) - goal, _end(ends, n)).otherwise(_end(ends, n + 1)))

    def forward(least: Column) -> Column:
        def cut(done: Column, k: Column) -> Column:
            previous = F.coalesce(F.get(done, k - 2), F.lit(0).cast("long"))
            furthest = _end(ends, _reached(ends, previous + capacity))
            goal = F.floor(total * (k / n_shards)).cast("long")
            return F.concat(done, F.array(F.least(furthest, F.greatest(nearest(goal), F.get(least, k - 1), previous))))
        return F.aggregate(F.sequence(F.lit(1), F.lit(n_shards - 1)), F.array().cast("array<long>"), cut)

    if n_shards == 1:
        return F.array().cast("array<long>")
    return bind(F.aggregate(F.sequence(F.lit(1), F.lit(n_shards - 1)), F.array(total), earliest), forward)


def _pieces(groups: DataFrame, bits: int) -> DataFrame:
    """``first, last, size``: runs of ``groups`` whose hashes begin with the same ``bits``."""
    return groups.groupBy(F.shiftright("text_crc32", HASH_BITS - bits).alias("_start")).agg(
        F.min("text_crc32").alias("first"), F.max("text_crc32").alias("last"), F.sum("size").alias("size")).drop("_start")


def _in_one_row(pieces: DataFrame) -> DataFrame:
    """All pieces in order as one array, with where they end."""
    ends = pieces.withColumn("end", F.sum("size").over(Window.orderBy("first")))
    return ends.groupBy().agg(F.sort_array(F.collect_list(F.struct("first", "last", "end", "size"))).alias("pieces"))


def _undecided(pieces: DataFrame, n_shards: int) -> DataFrame:
    """The pieces of several groups in which a cut of the least capacity can fall."""
    reach = lambda rounded, other: lambda e: bind(
        _capacity(e, n_shards, other), lambda capacity: _filled(e, capacity, n_shards, rounded))
    row = (_in_one_row(pieces).where(F.size("pieces") > 0)
           .withColumn("earliest", bind(F.col("pieces.end"), reach(_down, _up)))
           .withColumn("latest", bind(F.col("pieces.end"), reach(_up, _down))))
    start = F.col("end") - F.col("size")
    return (row.select("earliest", "latest", F.inline("pieces"))
            .where((F.get("earliest", _reached(F.col("latest"), start)) < F.col("end")) & (F.col("first") < F.col("last")))
            .select("first"))


def shard_ends(groups: DataFrame, n_shards: int) -> list[int]:
    """The last hash of every shard but the last one, -1 before any; ``groups`` has ``text_crc32, size``."""
    bits = FIRST_BITS
    pieces = store(_pieces(groups, bits), "shard-pieces")
    while bits < HASH_BITS:
        split = store(_undecided(pieces, n_shards), "split-pieces")
        if split.isEmpty():
            break
        # There are never more pieces to split than the one row above held.
        start = F.shiftright("text_crc32", HASH_BITS - bits)
        inside = groups.join(F.broadcast(split.select(F.shiftright("first", HASH_BITS - bits).alias("_split"))), start == F.col("_split"))
        bits = min(HASH_BITS, bits + STEP_BITS)
        finer = store(pieces.join(split, "first", "left_anti").unionByName(_pieces(inside, bits)), "shard-pieces")
        drop(pieces, split)
        pieces = finer
    hashes = lambda e: bind(_capacity(e, n_shards), lambda capacity: F.transform(
        _cuts(e, capacity, n_shards), lambda cut: F.coalesce(F.get("pieces.last", _reached(e, cut) - 1), F.lit(-1))))
    row = _in_one_row(pieces).where(F.size("pieces") > 0).select(bind(F.col("pieces.end"), hashes)).first()
    return row[0] if row else []


def assign_shards(rows: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` (with ``size`` and ``text_crc32``) and, added, ``shard`` and ``slot``."""
    groups = store(rows.groupBy("text_crc32").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")), "text-groups")
    ends = F.array(*map(F.lit, shard_ends(groups, n_shards))).cast("array<long>")
    shard = _reached(ends, F.col("text_crc32") - 1).alias("shard")
    bins = groups.groupBy(_bin("text_crc32")).agg(F.sum("rows").alias("rows"))
    share = F.ceil(F.col("rows") * BINS / F.sum("rows").over(Window.partitionBy())).cast("int")
    bins = store(bins.select("_bin", share.alias("_cells")), "shard-bins")

    # Both tables are small by construction: at most BINS bins, and 2 * BINS cells and one more for each cut.
    cell = F.pmod(F.xxhash64("_key"), F.col("_cells")).alias("_cell")
    counts = (rows.select(F.col(key).alias("_key"), shard, _bin("text_crc32")).join(F.broadcast(bins), "_bin")
              .select("_bin", "shard", cell).groupBy("shard", "_bin", "_cell").agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("shard").orderBy("_bin", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_bin", "_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))

    placed = (rows.drop("shard", "slot").withColumns({"_key": F.col(key), "_bin": _bin("text_crc32"), "shard": shard})
              .join(F.broadcast(bins), "_bin").withColumn("_cell", cell)
              .join(F.broadcast(offsets), ["shard", "_bin", "_cell"]))
    within = F.row_number().over(Window.partitionBy("shard", "_bin", "_cell").orderBy("_key", "text_crc32", "size"))
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*columns, "shard", (F.col("_offset") + within - 1).alias("slot"))


def _bin(crc: str) -> Column:
    return F.shiftright(F.col(crc), HASH_BITS - (BINS.bit_length() - 1)).cast("int").alias("_bin")
