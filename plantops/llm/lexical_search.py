"""The best-matching documents for each of a set of texts, by weighted shared terms.

Documents are read once, keeping of each only its length and how often it holds the
terms asked for. The statistics of all documents then give every term its weight, and
the blocks of documents are searched side by side.

Within a block, each term has a posting list of its documents, in order, with what it
adds to their scores, and a sparse table that tells the greatest such impact between any
two places of the list. The search goes best first: the sum of the terms' greatest
impacts bounds every document of an interval. The interval with the highest bound is split
at the document where one term has its greatest impact; that document is scored, and
the two rest intervals get their own bounds. It ends when no bound reaches the
worst of the best documents so far, also of the blocks that the same task searched before.

Odd input: a null text has no terms. An item without terms finds nothing. Items that
share an id are one item with all their terms. Repeated rows are ranked each on its own.
Documents without an id come after others of equal score. Other columns don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantops.llm import textwords
from plantops.llm.scratch import drop, store

# So many items are searched in one pass over the documents' terms.
ITEMS = 1000
# Intervals that are split at a time.
STEP = 256
# A posting's impact and its document's place in the block share one number.
PLACE_BITS = 16
NO_ID = np.iinfo(np.int64).max


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hash of every term of each text, repeats included."""
    for _, _, data, ends in textwords.blocks(texts):
        words, bounds = textwords.word_hashes(data, ends, separators=textwords.PUNCTUATION)
        yield from (words[a:b] for a, b in zip(bounds, bounds[1:]))


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts``: each document's length and the terms of ``vocabulary`` it holds.

    ``vocabulary`` is sorted; ``terms`` are places in it.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, counts = [], [], []
            for words in _terms(batch.column(1)):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                found, times = np.unique(at[vocabulary[at] == words], return_counts=True)
                n.append(len(words))
                terms.append(found.astype(np.int32))
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n long, terms array<int>, counts array<long>")


class _Postings:
    """One item's posting lists over a block of documents, one after the other, with their sparse table."""

    def __init__(self, doc: np.ndarray, impact: np.ndarray, lengths: np.ndarray, n_docs: int):
        self.impact = impact
        # For every term, where its documents from each place of the block on begin in the lists.
        self.start = np.zeros((len(lengths), n_docs + 1), np.int32)
        self.start[np.repeat(np.arange(len(lengths)), lengths), doc + 1] = 1
        np.cumsum(self.start, axis=1, out=self.start)
        self.start += (np.cumsum(lengths) - lengths).astype(np.int32)[:, None]
        levels = [(impact << PLACE_BITS) | doc]
        while 2 << (len(levels) - 1) <= lengths.max(initial=0):
            last, half = levels[-1], 1 << (len(levels) - 1)
            wider = last.copy()
            np.maximum(last[:-half], last[half:], out=wider[:-half])
            levels.append(wider)
        self.table = np.stack(levels)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals of places, the sum of the terms' greatest impacts, and where the greatest one of all is."""
        a, b = self.start[:, low], self.start[:, high]
        level = np.frexp(np.maximum(b - a, 1).astype(np.float64))[1] - 1
        best = np.maximum(self.table[level, np.minimum(a, len(self.impact) - 1)],
                          self.table[level, np.maximum(b - (1 << level), 0)])
        best = np.where(b > a, best, 0)
        return (best >> PLACE_BITS).sum(axis=0), best.max(axis=0) & ((1 << PLACE_BITS) - 1)

    def scores(self, places: np.ndarray) -> np.ndarray:
        a, b = self.start[:, places], self.start[:, places + 1]
        return np.where(b > a, self.impact[np.minimum(a, len(self.impact) - 1)], 0).sum(axis=0)


def best_documents(postings: _Postings, ids: np.ndarray, limit: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``ids, scores`` of the ``limit`` best documents of a block and those in ``best``."""
    best_ids, best_scores = best
    low, high = np.array([0]), np.array([len(ids)])
    bound, split = postings.greatest(low, high)
    while len(low):
        floor = max(1, best_scores[-1] if len(best_scores) == limit else 1)
        open_ = bound >= floor
        low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
        if not len(low):
            break
        first = np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else np.arange(len(bound))
        scores = postings.scores(split[first])
        good = scores >= floor
        best_ids = np.concatenate([best_ids, ids[split[first][good]]])
        best_scores = np.concatenate([best_scores, scores[good]])
        order = np.lexsort([best_ids, -best_scores])[:limit]
        best_ids, best_scores = best_ids[order], best_scores[order]
        rest_low = np.concatenate([low[first], split[first] + 1])
        rest_high = np.concatenate([split[first], high[first]])
        some = rest_high > rest_low
        rest_low, rest_high = rest_low[some], rest_high[some]
        rest_bound, rest_split = postings.greatest(rest_low, rest_high)
        kept = np.ones(len(low), bool)
        kept[first] = False
        low, high = np.concatenate([low[kept], rest_low]), np.concatenate([high[kept], rest_high])
        bound, split = np.concatenate([bound[kept], rest_bound]), np.concatenate([split[kept], rest_split])
    return best_ids, best_scores


def _search(counted: DataFrame, queries: list[tuple[int | None, np.ndarray]], weight: np.ndarray,
            n_docs: int, n_terms: int, limit: int) -> DataFrame:
    """Each partition's ``limit`` best documents for every query, a query being an id and its terms' places."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        blocks = (batch.slice(at, 1 << PLACE_BITS) for batch in batches for at in range(0, batch.num_rows, 1 << PLACE_BITS))
        for block in blocks:
            ids = block.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            n = block.column(1).to_numpy()
            term, count = (block.column(i).flatten().to_numpy() for i in (2, 3))
            doc = np.repeat(np.arange(len(ids)), np.diff(block.column(2).offsets.to_numpy()))
            order = np.argsort(term, kind="stable")
            term, count, doc = term[order], count[order], doc[order]
            longer = 50 + 50 * n * n_docs // max(n_terms, 1)
            impact = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * longer[doc]))
            for q, (_, terms) in enumerate(queries):
                a, b = np.searchsorted(term, terms), np.searchsorted(term, terms, "right")
                lists = np.concatenate([np.arange(x, y) for x, y in zip(a, b)] + [np.zeros(0, int)])
                if len(lists):
                    best[q] = best_documents(_Postings(doc[lists], impact[lists], b - a, len(ids)), ids, limit, best[q])
        for (item, _), (ids, scores) in zip(queries, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                ["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``limit`` documents that match each of ``items`` best.

    The item set is taken in parts of at most ``ITEMS``; each part's terms and weights are
    all that tasks get besides the documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = items.count() // ITEMS + 1
    found = []
    for part in range(parts):
        terms: dict[int | None, np.ndarray] = {}
        rows = items.where(F.pmod(F.hash("item_id"), F.lit(parts)) == part).toArrow()
        texts = rows.column("text").combine_chunks()
        for item, words in zip(rows.column("item_id").to_pylist(), _terms(texts)):
            terms[item] = np.union1d(terms.get(item, np.zeros(0, np.uint64)), words)
        vocabulary = np.unique(np.concatenate([*terms.values(), np.zeros(1, np.uint64)]))
        counted = store(term_counts(docs, vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])
        queries = [(item, np.searchsorted(vocabulary, words).astype(np.int32)) for item, words in terms.items()]
        found.append(store(_search(counted, queries, weight, n_docs, n_terms, limit), "found-documents"))
        drop(counted)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
            .select("item_id", "rank", "doc_id", "score"))
