"""Near copies among whole texts: MinHash bands, signature checks, exact sets, components.

A text's set is its distinct five-word shingles. Texts with equal sets are one
class and take part once. Each class has ``BANDS * ROWS`` minima under universal
hash functions; classes that agree on a whole band share a bucket. A pair of
similarity 0.85 shares none with a probability of four in ten million; at 0.3 one
pair in seventeen shares one, so buckets also join texts with little in common.
Inside each bucket the signatures are compared, and only texts whose signatures are
near, directly or through others, form a group of candidates. Common passages thus
don't tie unlike texts together.

The full sets decide inside the groups. Large buckets and groups are dealt into
chunks of limited size so that no task holds one whole. Of their links, only those
that join something new are returned, never all pairs.

Odd input: null and empty texts have an empty set and are linked with nothing.
Texts of fewer than five words are one shingle. Texts that share an id are linked
with each other. A row without an id belongs to its class if that has any id, else
it has no component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantops.llm import textwords
from plantops.llm.components import components
from plantops.llm.scratch import drop, store

SHINGLE = 5
BANDS, ROWS = 25, 5
_random = np.random.default_rng(11)
_FACTOR = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)

# A chunk of a candidate group holds about so many texts and shingles at most.
CHUNK_TEXTS, CHUNK_SHINGLES = 1000, 1_000_000

# Pairs whose signatures agree less are not compared in full: five standard
# deviations below a similarity of 0.85.
SLACK = 5.0


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of a non-empty shingle set under all hash functions."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTOR), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(folded), 2048):
        np.minimum(least, (folded[at:at + 2048, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    return least


def _band_keys(minima: np.ndarray) -> np.ndarray:
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in minima.reshape(BANDS, ROWS).T:
        key = textwords.mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key.view(np.int64)


def _floor(similarity: float) -> float:
    """The share of minima in which signatures agree at least, at this similarity of their sets."""
    return similarity - SLACK * (similarity * (1 - similarity) / len(_FACTOR)) ** 0.5


def text_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, bands, minima``: what of each text's set the search needs.

    ``minima`` has the last byte of each minimum: unlike minima agree in one of 256 cases.
    """
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, minima binary"

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, ends in textwords.blocks(batch.column(1)):
                words, bounds = textwords.word_hashes(data, ends)
                counts, digests, bands, least = [], [], [], []
                for a, b in zip(bounds, bounds[1:]):
                    shingles = textwords.shingle_hashes(words[a:b], SHINGLE)
                    counts.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    minima = signature(shingles) if len(shingles) else None
                    bands.append(None if minima is None else _band_keys(minima))
                    least.append(None if minima is None else minima.astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(least, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "bands", "minima"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, schema)


def _deal(rows: DataFrame, chunks: Column) -> DataFrame:
    """Adds ``chunk, low, high``: rows with equal ``low`` and ``high`` are the two chunks of a group that meet.

    ``chunks`` says into how many a row's group is dealt. Each chunk meets every other one and itself.
    """
    dealt = rows.withColumn("_chunks", chunks).withColumn("chunk", F.pmod(F.hash("node"), F.col("_chunks")))
    meets = F.transform(F.sequence(F.lit(0), F.col("_chunks") - 1), lambda other: F.struct(
        F.least("chunk", other).alias("low"), F.greatest("chunk", other).alias("high")))
    return dealt.select(*rows.columns, "chunk", F.inline(meets))


def _near_signatures(nodes: np.ndarray, minima: np.ndarray, floor: float) -> Iterator[tuple[int, int]]:
    """Links that join all signatures which agree in ``floor`` of their minima, also through others."""
    left = np.arange(len(nodes))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = (minima[left] == minima[at]).mean(axis=1) >= floor
            yield from ((int(nodes[at]), int(nodes[i])) for i in left[near])
            reached.extend(left[near])
            left = left[~near]


def candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links ``node, other`` between texts that share a band and have near signatures."""
    keys = classes.select("node", F.explode("bands").alias("key"))
    # Near copies share many bands; buckets with the same texts are compared once.
    buckets = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("texts"), F.min("node").alias("least"),
                                       F.bit_xor(F.xxhash64("node")).alias("members"))
               .where("texts > 1").groupBy("texts", "least", "members").agg(F.min("key").alias("key")))
    shared = keys.join(buckets.select("key", "texts"), "key")
    dealt = _deal(shared, F.ceil(F.col("texts") / CHUNK_TEXTS).cast("int")).join(classes.select("node", "minima"), "node")
    gathered = dealt.groupBy("key", "low", "high").agg(F.collect_list(F.struct("node", "minima")).alias("texts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for texts in batch.column(0):
                nodes, minima = texts.values.flatten()
                table = np.frombuffer(b"".join(minima.to_pylist()), np.uint8).reshape(len(nodes), -1)
                links += _near_signatures(nodes.to_numpy(), table, _floor(similarity))
            node, other = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(other, pa.int64())], ["node", "other"])

    return gathered.select("texts").mapInArrow(compare, "node long, other long")


def _links_within(ids: np.ndarray, chunk: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple]:
    """Links that join the texts of a group; between two chunks, only pairs across them."""
    minima = np.stack([signature(s) for s in sets])
    size = np.array([len(s) for s in sets])
    floor = _floor(similarity)
    two = chunk.min() != chunk.max()
    pairs = []
    for i in range(len(ids) - 1):
        agree = (minima[i + 1:] == minima[i]).mean(axis=1)
        small, large = np.minimum(size[i + 1:], size[i]), np.maximum(size[i + 1:], size[i])
        near = (agree >= floor) & (small >= similarity * large)
        if two:
            near &= chunk[i + 1:] != chunk[i]
        found = np.flatnonzero(near)
        pairs.append(np.stack([np.full(len(found), i), found + i + 1, (-agree[found] * 1e6).astype(int)]))
    root = np.arange(len(ids))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    found = np.concatenate(pairs, axis=1) if pairs else np.zeros((3, 0), int)
    for i, j, _ in found[:, np.argsort(found[2], kind="stable")].T:
        a, b = top(i), top(j)
        if a == b:
            continue
        at = np.searchsorted(sets[i], sets[j])
        common = int((sets[i][np.minimum(at, size[i] - 1)] == sets[j]).sum())
        if common >= similarity * (size[i] + size[j] - common) - 1e-9:
            root[max(a, b)] = min(a, b)
            links.append((int(ids[i]), int(ids[j])))
    return links


def confirmed_links(docs: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Links ``node, other`` between the texts of each candidate group, from their full sets.

    ``groups`` has ``node, component, n_shingles`` for one document of each class.
    """
    sizes = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / CHUNK_TEXTS, F.sum("n_shingles") / CHUNK_SHINGLES))
        .cast("int").alias("chunks"))
    dealt = _deal(groups.join(sizes, "component"), F.col("chunks")).select("node", "component", "chunk", "low", "high")

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        sets = []
        for _, _, data, ends in textwords.blocks(pa.array(table["text"], pa.large_string())):
            words, bounds = textwords.word_hashes(data, ends)
            sets += [textwords.shingle_hashes(words[a:b], SHINGLE) for a, b in zip(bounds, bounds[1:])]
        full = np.array([len(s) > 0 for s in sets], bool)
        if full.sum() < 2:
            return pd.DataFrame({"node": [], "other": []}, dtype="int64")
        links = _links_within(table["node"].to_numpy()[full], table["chunk"].to_numpy()[full],
                              [s for s in sets if len(s)], similarity)
        return pd.DataFrame(links, columns=["node", "other"], dtype="int64")

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return (texts.join(dealt, "node").groupBy("component", "low", "high")
            .applyInPandas(compare, "node long, other long"))


def _links_by_id(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``node, other`` from the classes of each id that has several texts to that id."""
    texts = sets.where("n_shingles > 0").select("doc_id", "digest")
    several = (texts.groupBy("doc_id").agg(F.min("digest").alias("_first"), F.max("digest").alias("_last"))
               .where("_first <> _last").select("doc_id"))
    return (texts.join(several, "doc_id").distinct().join(classes.select("digest", "node"), "digest")
            .select("node", F.col("doc_id").alias("other")))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are linked when their sets have ``similarity`` in common (intersection to
    union); ``component_id`` is the least id that links reach. One document of each
    component is ``kept``.
    """
    sets = store(text_sets(docs), "text-sets")
    classes = store(sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"), F.any_value("minima").alias("minima"))
        .where("node is not null"), "text-classes")

    candidates = store(components(candidate_links(classes, similarity)), "candidates")
    groups = candidates.join(classes.select("node", "n_shingles"), "node")
    links = confirmed_links(docs, groups, similarity).unionAll(_links_by_id(sets, classes))
    joined = store(components(links), "components")

    named = classes.select("digest", "node").join(joined, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    result = (sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
              .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                          .otherwise(F.col("doc_id"))))
    drop(candidates)
    return result.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """One row of each group of near copies, with all its columns: that with the least id.

    Rows are told apart by a number of their own, so copies without an id go too, and
    different texts under one id stay. Texts without words are no copies; they all stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    numbered = store(docs.select(F.monotonically_increasing_id().alias("number"), row), "numbered-rows")
    groups = near_duplicate_groups(numbered.select(F.col("number").alias("doc_id"), "row.text"), similarity)
    ids = numbered.select("number", F.col("row.doc_id").alias("id"))
    kept = (groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
            .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "number")).alias("least"))
            .select("least.number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")
