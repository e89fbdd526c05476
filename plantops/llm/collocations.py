"""Word sequences that occur together far more often than their parts would by chance.

Single words and the longest windows are counted: each word with the words that
follow it in its piece of text, padded with ``END`` where the piece is over. Every
shorter phrase begins a window wherever it stands, so its count is the sum over the
windows that begin with it. Windows that begin with the same two words go to the same
of many buckets, as blocks of numbers, and each bucket is sorted and counted by itself.

Words travel as 64-bit hashes; the words of the phrases that are returned are looked
up in the texts at the end. Two words share a hash with a probability of one in a
million at six million different words.

Odd input: a null text is empty. A null language counts as ``und``. Repeated rows
count as often as they occur. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantops.llm import textwords
from plantops.llm.scratch import store

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SEPARATORS = BREAKS | np.isin(np.arange(256), list(b" \t"))
END = 0

# So many windows are combined at a time before they leave a task.
CHUNK_WINDOWS = 1 << 20

# Phrases are counted in 2 ** BUCKET_BITS buckets, which keeps each small in large corpora.
BUCKET_BITS = 11

# Each language's phrases are ranked in so many parts before the best of the parts are.
RANK_PARTS = 64


def _hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = textwords.word_hashes(data, ends, separators=SEPARATORS)
    return np.maximum(hashes, np.uint64(END + 1)), bounds


def _windows(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """A column for each of the window's words, with one row a word; and each word's text."""
    words, bounds = _hashes(data, ends)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(bounds))
    begin = textwords.word_begins(~SEPARATORS[data], ends)
    piece = np.cumsum(BREAKS[data], dtype=np.int64)[begin] + text
    columns = [words]
    for ahead in range(1, size):
        following = np.full(len(words), END, np.uint64)
        same = piece[ahead:] == piece[:-ahead]
        following[:len(same)][same] = words[ahead:][same]
        columns.append(following)
    return columns, text


def _packed(columns: list[np.ndarray]) -> tuple[np.ndarray, list[bytes]]:
    """Equal phrases made one and counted, as one block of numbers for each bucket; and the buckets.

    A block has a row for each word's hash and one for the counts. Phrases that begin
    with the same two words share a bucket.
    """
    def mixed(words: list[np.ndarray]) -> np.ndarray:
        key = np.zeros(len(words[0]), np.uint64)
        for column in words:
            key = textwords.mix(key + column)
        return key

    low = np.uint64(64 - BUCKET_BITS)
    # Where other phrases come between equal ones, both stay; they are added up later.
    order = np.argsort(mixed(columns[:2]) >> low << low | mixed(columns) >> np.uint64(BUCKET_BITS))
    columns = [column[order] for column in columns]
    first = _firsts(columns)
    columns = [column[first] for column in columns]
    table = np.stack([*columns, np.diff(first, append=len(order)).astype(np.uint64)])
    bucket = (mixed(columns[:2]) >> low).astype(np.int32)
    begin = _firsts([bucket])
    return bucket[begin], [block.tobytes() for block in np.split(table, begin[1:], axis=1)]


def _firsts(columns: list[np.ndarray]) -> np.ndarray:
    """Where rows begin that differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)


def count_windows(docs: DataFrame, size: int) -> DataFrame:
    """``bucket, lang, width, block``: the words and the windows of ``size`` words, partly combined."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[list[np.ndarray]]] = {}
        held = 0

        def release() -> Iterator[pa.RecordBatch]:
            for lang, parts in waiting.items():
                columns = [np.concatenate(column) for column in zip(*parts)]
                phrases = columns[1] != END
                for chosen in (columns[:1], [column[phrases] for column in columns]):
                    if len(chosen[0]):
                        buckets, blocks = _packed(chosen)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(buckets), pa.repeat(pa.scalar(lang, pa.string()), len(blocks)),
                             pa.repeat(pa.scalar(len(chosen), pa.int32()), len(blocks)), pa.array(blocks, pa.binary())],
                            ["bucket", "lang", "width", "block"])
            waiting.clear()

        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy()
            for first, last, data, ends in textwords.blocks(batch.column(1)):
                columns, text = _windows(data, ends, size)
                code = codes[first:last][text]
                for value in np.unique(code):
                    chosen = code == value
                    waiting.setdefault(langs.dictionary[value].as_py(), []).append([c[chosen] for c in columns])
                held += len(code)
                if held >= CHUNK_WINDOWS:
                    yield from release()
                    held = 0
        yield from release()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        windows, "bucket int, lang string, width int, block binary")


def phrase_counts(docs: DataFrame, size: int, min_count: int) -> DataFrame:
    """``lang, words, n`` of all phrases up to ``size`` words that occur ``min_count`` times or more.

    ``words`` has the hashes of the phrase's words. The empty phrase counts all words of
    a language, however few; it has several rows, to be added up.
    """
    def frequent(bucket: pa.Table) -> pa.Table:
        found = [(pa.array([], pa.string()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.int64()))]

        def add(lang: str, words: np.ndarray, n: np.ndarray) -> None:
            offsets = np.arange(len(n) + 1, dtype=np.int32) * len(words)
            found.append((pa.repeat(pa.scalar(lang, pa.string()), len(n)),
                          pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.T.ravel().view(np.int64))),
                          pa.array(n.astype(np.int64))))

        blocks: dict[tuple[str, int], list[np.ndarray]] = {}
        for lang, width, block in zip(*[bucket.column(c).to_pylist() for c in ("lang", "width", "block")]):
            blocks.setdefault((lang, width), []).append(np.frombuffer(block, np.uint64).reshape(width + 1, -1))
        for (lang, width), parts in blocks.items():
            table = np.concatenate(parts, axis=1)
            table = table[:, np.lexsort(table[width - 1::-1])]
            # Every shorter phrase begins a window wherever it stands; single words come by themselves.
            for length in range(min(width, 2), width + 1):
                first = _firsts(list(table[:length]))
                n = np.add.reduceat(table[width], first)
                often = (n >= min_count) & (table[length - 1, first] != END)
                add(lang, table[:length, first[often]], n[often])
            if width == 1:
                add(lang, np.zeros((0, 1), np.uint64), table[width].sum(keepdims=True))
        return pa.Table.from_arrays([pa.chunked_array(column) for column in zip(*found)], ["lang", "words", "n"])

    return count_windows(docs, size).groupBy("bucket").applyInArrow(frequent, "lang string, words array<long>, n long")


def _without_parts(phrases: DataFrame, share: float) -> DataFrame:
    """Leaves out phrases that stand inside one longer phrase in ``share`` of their places or more."""
    size = F.size("words")
    # Every start and length of a shorter phrase of two words or more.
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("words", start, length))))
    inside = (phrases.where(size > 2).select("lang", F.explode(parts).alias("words"), "n")
              .groupBy("lang", "words").agg(F.max("n").alias("_longer")))
    covered = F.coalesce(F.col("_longer"), F.lit(0)) >= F.lit(share) * F.col("n")
    return phrases.join(inside, ["lang", "words"], "left").where(~covered).drop("_longer")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, words, a, l, r, score``: each phrase at the cut where its parts attract each other least.

    The score is a million times a * a / (l * r), rounded down, in exact decimals.
    """
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")),
                             "rest": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    return (cuts.withColumn("score", score).groupBy("lang", "words", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
            .select("lang", "words", "a", "_cut.l", "_cut.r", "_cut.score"))


def _spelled(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``hash, word`` of the words in ``wanted`` (``hash``), looked up in the texts."""
    def spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, ends in textwords.blocks(batch.column(0)):
                hashes, _ = _hashes(data, ends)
                begin = textwords.word_begins(~SEPARATORS[data], ends)
                stop = np.append(np.flatnonzero(SEPARATORS[data]), len(data))
                edge = np.append(ends, len(data))
                found, at = np.unique(hashes, return_index=True)
                start = begin[at]
                end = np.minimum(stop[np.searchsorted(stop, start)], edge[np.searchsorted(edge, start, "right")])
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)),
                     pa.array([raw[a:b].lower().decode("utf-8", "replace") for a, b in zip(start, end)], pa.string())],
                    ["hash", "word"])

    words = docs.select("text").mapInArrow(spellings, "hash long, word string")
    return words.join(wanted, "hash", "left_semi").groupBy("hash").agg(F.min("word").alias("word"))


def collocations(docs: DataFrame, size: int = 3, min_count: int = 10, part_share: float = 0.5,
                 limit: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's strongest phrases of 2 to ``size`` words.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts at its
    weakest cut do, and ``n`` the number of words in its language. Phrases that mostly
    (``part_share``) stand inside a longer one are left out. Equal scores go by ``a``,
    then by the phrase.
    """
    counts = store(phrase_counts(docs, size, min_count), "phrase-counts")
    phrases = _without_parts(counts.where(F.size("words") > 1), part_share)
    scored = _weakest_cuts(phrases, counts.where(F.size("words") > 0))
    # Ties stay until the words are known.
    for part in (["lang", F.pmod(F.hash("words"), F.lit(RANK_PARTS))], ["lang"]):
        best = Window.partitionBy(*part).orderBy(F.desc("score"), F.desc("a"))
        scored = scored.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= limit).drop("_rank")
    best = store(scored, "best-phrases")

    words = best.select("lang", "words", F.posexplode("words").alias("_at", "hash"))
    spelled = words.join(_spelled(docs, words.select("hash").distinct()), "hash")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "word"))), lambda w: w["word"]), " ")
    named = best.join(spelled.groupBy("lang", "words").agg(phrase.alias("phrase")), ["lang", "words"])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where(F.size("words") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    return (named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
