"""Test items inside training texts, verbatim or edited.

Every run of three words of an item is a seed, however common it is. Each text is
searched for the seeds, and the item is aligned with the words around the hits
(Smith-Waterman), so changed, missing and added words only lower the score. Where
too few of an item's words stand close together for the wanted score, as around a
phrase of ordinary language, no alignment is needed. A text's result depends on
that text and the items alone, not on the rest of the corpus.

Items go to the tasks in blocks of limited size; each block takes one pass.
Texts never leave their tasks.

Odd input: null and empty texts match nothing, nor do items of fewer than three
words or without an id. Repeated rows of a text or an item repeat their matches
once. Words are letters, digits and all characters beyond ASCII, in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.llm import textwords

RUN = 3
BLOCK_CHARS = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1


class Items:
    """A block of items: their words, and all seeds sorted by hash."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        self.ids, self.words, seeds = ids, [], []
        for _, _, data, ends in textwords.blocks(texts):
            words, bounds = textwords.word_hashes(data, ends, separators=textwords.PUNCTUATION)
            self.words += [words[a:b] for a, b in zip(bounds, bounds[1:])]
        for item, words in enumerate(self.words):
            runs = _runs(words)
            seeds.append(np.stack([runs, np.full(len(runs), item, np.uint64), np.arange(len(runs), dtype=np.uint64)]))
        every = np.concatenate(seeds, axis=1) if seeds else np.zeros((3, 0), np.uint64)
        every = every[:, np.argsort(every[0], kind="stable")]
        self.run, self.item, self.at = every[0], every[1].astype(int), every[2].astype(int)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.run >> np.uint64(44)] = True
        self.length = np.array([len(words) for words in self.words], int)
        self.known = [np.unique(words) for words in self.words]

    def hits(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The item of every seed in ``runs``, and where the item would begin; sorted by both."""
        places = np.flatnonzero(self.filter[runs >> np.uint64(44)])
        first = np.searchsorted(self.run, runs[places])
        n = np.searchsorted(self.run, runs[places], "right") - first
        seeds = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, start = self.item[seeds], np.repeat(places, n) - self.at[seeds]
        order = np.lexsort((start, item))
        return item[order], start[order]

    def can_reach(self, item: int, part: np.ndarray, min_score: float) -> bool:
        """Whether ``part`` has enough of the item's words close together for ``min_score``.

        An alignment of that score matches at least this share of the item's words, and
        its matches pay for all words that it adds, which limits its length.
        """
        known, length = self.known[item], self.length[item]
        held = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
        before = np.concatenate([[0], np.cumsum(held)])
        span = min(int(length * (1 + MATCH * max(1 - min_score, 0) / -GAP)) + 1, len(part))
        return (before[span:] - before[:len(before) - span]).max() >= min_score * length


def _runs(words: np.ndarray) -> np.ndarray:
    n = len(words) - RUN + 1
    run = np.zeros(max(n, 0), np.uint64)
    for i in range(RUN):
        run = textwords.mix(run * np.uint64(31) + words[i:i + max(n, 0)])
    return run


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and the place after its last word in ``text``."""
    steps = -GAP * np.arange(len(text) + 1)
    above, best, end = np.zeros(len(text) + 1, int), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(text == word, MATCH, MISMATCH), above[1:] + GAP)
        # Words left out on the text's side: the best start to the left, less the gap up to here.
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
        above = row
    return best, end


def _matches(words: np.ndarray, items: Items, min_score: float) -> Iterator[tuple]:
    """``item, score, first word, last word`` of the best alignment of each item found in a text."""
    item, start = items.hits(_runs(words))
    if not len(item):
        return
    pad = items.length[item] // 2
    low, high = np.maximum(start - pad, 0), start + items.length[item] + pad
    # Hits of one item whose surroundings overlap are aligned together.
    begins = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (low[1:] > high[:-1])]))
    ends = np.append(begins[1:], len(item)) - 1
    regions: dict[int, list] = {}
    for at, first, last in zip(item[begins].tolist(), low[begins].tolist(), high[ends].tolist()):
        if items.can_reach(at, words[first:last], min_score):
            regions.setdefault(at, []).append((first, last))
    for item, spans in regions.items():
        wanted, found = items.words[item], (0.0, 0, 0)
        for low, high in spans:
            part = words[low:high]
            score, end = align(wanted, part)
            share = score / (MATCH * len(wanted))
            if share >= min_score and share > found[0]:
                _, length = align(wanted[::-1], part[:end][::-1])
                found = (share, low + end - length, low + end - 1)
        if found[0]:
            yield (item, *found)


def _item_blocks(items: DataFrame) -> Iterator[Items]:
    usable = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        yield Items(rows["item_id"].to_numpy(), pa.array(rows["text"], pa.large_string()))


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word`` for each item inside a text.

    ``score`` is the alignment's share of what a verbatim copy would reach.
    """
    context, texts = docs.sparkSession.sparkContext, docs.select(F.col("doc_id").cast("long"), "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    result = None
    for block in _item_blocks(items):
        sent = context.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=sent) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for first, last, data, ends in textwords.blocks(batch.column(1)):
                    words, bounds = textwords.word_hashes(data, ends, separators=textwords.PUNCTUATION)
                    rows = [(first + i, *match) for i in range(last - first)
                            for match in _matches(words[bounds[i]:bounds[i + 1]], items, min_score)]
                    if rows:
                        row, item, *rest = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(row)), pa.array(items.ids[list(item)]),
                             *(pa.array(np.array(values)) for values in rest)],
                            ["doc_id", "item_id", "score", "first_word", "last_word"])

        found = texts.mapInArrow(
            search, f"doc_id long, item_id {item_type}, score double, first_word long, last_word long")
        result = found if result is None else result.unionAll(found)
    return result.distinct()


def drop_leaked(docs: DataFrame, items: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold none of ``items``; rows without an id stay."""
    leaked = find_leaks(docs, items, min_score).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
