"""Near copies by SimHash: fingerprints that differ in few bits, found through shared blocks.

A fingerprint has 64 bits; a bit is set if it is set in the hashes of more than half
of the text's three-word shingles. Cut into ``BLOCKS`` blocks, two fingerprints that
differ in at most ``distance`` bits agree in all but ``distance`` of the blocks. So every
choice of ``BLOCKS - distance`` blocks is a key, and close fingerprints share at least
one. With six blocks and a distance of three that makes 20 keys of about 32 bits, few
enough rows a key for a corpus of billions.

Equal fingerprints take part once. Those that share a key are compared within chunks
of limited size, and only links that join something new come back, never all pairs.

Odd input: null and empty texts have the fingerprint zero, which is linked like any
other. Texts of one or two words are one shingle. Rows that share an id are one node:
their fingerprints are linked. A row without an id links others like any row; its own
component is the least id it reaches, null if there is none. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.llm.components import components
from plantops.llm.scratch import drop, store

SHINGLE, SEED = 3, 42
BLOCKS = 6
# Hashes whose bits are counted at a time.
CHUNK_HASHES = 1 << 16
# A task compares about so many rows; fingerprints of one key are dealt into chunks of at most CHUNK.
TASK_ROWS, CHUNK = 200_000, 4096


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK_HASHES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + CHUNK_HASHES], stops[at:at + CHUNK_HASHES])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row, the fingerprint as a signed number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"") for text in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fingerprint long")


def _keys(distance: int) -> list[int]:
    """The bits that each choice of blocks keeps, as signed masks."""
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Of a negative number, only the magnitude's bits would be counted.
    return np.bitwise_count((a ^ b).view(np.uint64))


def _joining(values: np.ndarray, chunk: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the close ones among ``values``; between two chunks, only pairs across them."""
    group = np.arange(len(values))
    across = chunk.min() != chunk.max()
    links = []
    for i in range(len(values) - 1):
        near = _differing(values[i + 1:], values[i]) <= distance
        near &= group[i + 1:] != group[i]
        if across:
            near &= chunk[i + 1:] != chunk[i]
        found = np.flatnonzero(near) + i + 1
        # One link for each group that is joined.
        joined, first = np.unique(group[found], return_index=True)
        links += [(int(values[i]), int(values[j])) for j in found[first]]
        if len(joined):
            group[np.isin(group, joined)] = group[i]
    return links


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``node, other`` that join all fingerprints at most ``distance`` bits apart.

    ``prints`` has each ``fingerprint`` once.
    """
    keys = F.array(*[F.struct(F.lit(i).cast("byte").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(_keys(distance))])
    keyed = prints.select("fingerprint", F.inline(keys))
    shared = (keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .withColumn("chunks", F.ceil(F.col("n") / CHUNK).cast("int")))
    # Each chunk of a key meets every other one, and itself if it is the only one or comes first in the pair.
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.least("chunk", other).alias("low"), F.greatest("chunk", other).alias("high")))
    met = store(keyed.join(shared, ["choice", "bits"])
                .withColumn("chunk", F.pmod(F.hash("fingerprint"), F.col("chunks")))
                .select("fingerprint", "choice", "bits", "chunk", F.inline(meets)), "shared-blocks")
    tasks = met.count() // TASK_ROWS + 1

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["choice", "bits", "low", "high"])
        keys = table[["choice", "bits", "low", "high"]].to_numpy()
        edges = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
        values, chunk = table["fingerprint"].to_numpy(), table["chunk"].to_numpy()
        size = np.diff(edges)
        two = edges[:-1][size == 2]
        two = two[_differing(values[two], values[two + 1]) <= distance]
        links = [np.stack([values[two], values[two + 1]], axis=1)]
        for a, b in zip(edges[:-1][size > 2], edges[1:][size > 2]):
            links.append(np.array(_joining(values[a:b], chunk[a:b], distance), np.int64).reshape(-1, 2))
        return pd.DataFrame(np.unique(np.concatenate(links), axis=0), columns=["node", "other"])

    links = (met.groupBy(F.pmod(F.xxhash64("choice", "bits", "low", "high"), F.lit(tasks)).alias("_task"))
             .applyInPandas(compare, "node long, other long"))
    return links.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()


def simhash_groups(docs: DataFrame, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    The fingerprint has 16 hexadecimal digits. ``component_id`` is the least id that
    links between fingerprints at most ``distance`` bits apart reach.
    """
    rows = store(fingerprints(docs), "fingerprints")
    prints = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    by_id = (rows.where("doc_id is not null").groupBy("doc_id")
             .agg(F.min("fingerprint").alias("other"), F.max("fingerprint").alias("_last")).where("other <> _last"))
    same_id = rows.join(by_id, "doc_id").select(F.col("fingerprint").alias("node"), "other")
    joined = store(components(close_links(prints, distance).union(same_id)), "fingerprint-components")

    grouped = prints.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
