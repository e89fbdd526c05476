"""A class-based bigram language model over whole texts.

Every word has one of ``CLASSES`` classes, learned from the words around it. The exchange
algorithm clusters the most frequent words, the seeds: each moves to the class in which the
counts of neighbouring classes say most about each other, until few words move. Every other
word then goes to the class where the same measure gains most from its own neighbours, which
Spark counts for all words. A word's probability is that of its class after the class
before it, times its own share of the class, both smoothed.

Word counts and classes grow with the corpus and stay distributed. Tasks share only the
``COMMON`` most frequent words with their counts and classes; a text's other words are looked
up by a join, where no word is frequent enough to load one task.

Words are known by 64-bit hashes. Odd input: null and empty texts are a text end
alone. Rows that share an id are scored each on its own text. Words that the model has not
seen form a class of their own. If no text is there to learn from, that is every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantops.llm import textwords
from plantops.llm.scratch import store

COMMON = 1 << 17
SEEDS = 2000
CLASSES = 40
UNSEEN, ENDS = CLASSES, CLASSES + 1  # the classes of unseen words and of text ends
KINDS = CLASSES + 2
SMOOTHING = 0.1
END = np.uint64(0x1D8E4E27C47D124F)  # stands for the end of a text
FLUSH = 1 << 20


def _tokens(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block: first row, end row, hashes of all words and ends, where each text's begin."""
    for first, last, data, ends in textwords.blocks(batch.column(column)):
        words, bounds = textwords.word_hashes(data, ends)
        yield first, last, np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, text ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, tokens, _ in _tokens(batch, 0):
                held.append(tokens)
                size += len(tokens)
                if size >= FLUSH:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def neighbour_counts(texts: DataFrame, clustered: np.ndarray) -> np.ndarray:
    """How often one clustered word follows another; the last two places are other words and text ends."""
    width = len(clustered) + 2
    shared = texts.sparkSession.sparkContext.broadcast(clustered)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, any_text = shared.value, np.zeros(width * width, np.int64), False
        for batch in batches:
            for _, _, tokens, begins in _tokens(batch, 0):
                any_text = True
                place = _places(tokens, known)
                before = np.roll(place, 1)
                before[begins[:-1]] = width - 1
                pairs, n = np.unique(before * width + place, return_counts=True)
                total[pairs] += n
        if any_text:
            pairs = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    counted = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # At most (SEEDS + 2) squared rows, however large the corpus.
    pairs = np.zeros(width * width)
    for rows in counted.toArrow().to_batches():
        pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(width, width)


def _places(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each token's place among the sorted ``known``, then those of other words and of text ends."""
    place = np.full(len(tokens), len(known))
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        place = np.where(known[at] == tokens, at, place)
    place[tokens == END] = len(known) + 1
    return place


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 6) -> np.ndarray:
    """A class for each clustered word; the two fixed places keep classes of their own.

    Moves a word to the class that raises ``sum f(pairs of classes) - sum f(classes)``
    most, where f(x) = x log x, in sweeps over the words from the most frequent on.
    """
    f = lambda x: x * np.log(np.maximum(x, 1e-300))
    words = len(pairs) - 2
    order = np.argsort(-pairs[:words].sum(1), kind="stable")
    of = np.empty(words + 2, int)
    of[order] = np.arange(words) % classes
    of[words:] = classes, classes + 1
    member = np.eye(classes + 2)[of]
    table = member.T @ pairs @ member
    to, came = pairs @ member, pairs.T @ member
    for _ in range(sweeps):
        moved = 0
        for w in order:
            old, own = of[w], pairs[w, w]
            after, before = to[w].copy(), came[w].copy()
            table[old] -= after
            table[:, old] -= before
            table[old, old] += own
            after[old] -= own
            before[old] -= own
            rows, columns = table.sum(1), table.sum(0)
            diagonal = np.diag(table)
            gain = (f(table + after).sum(1) - f(table).sum(1) + f(table + before[:, None]).sum(0) - f(table).sum(0)
                    - f(diagonal + after) - f(diagonal + before) + f(diagonal) + f(diagonal + after + before + own)
                    - f(rows + after.sum() + own) + f(rows) - f(columns + before.sum() + own) + f(columns))
            new = int(np.argmax(gain[:classes]))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            if new != old:
                moved, of[w] = moved + 1, new
                to[:, old] -= pairs[:, w]
                to[:, new] += pairs[:, w]
                came[:, old] -= pairs[w]
                came[:, new] += pairs[w]
        if moved <= words // 100:
            break
    return of


def _neighbours(classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The class before each token; a text begins after a text end."""
    before = np.roll(classes, 1)
    before[begins[:-1]] = ENDS
    return before


def other_words(texts: DataFrame, seeds: np.ndarray, classes: np.ndarray, gains: np.ndarray) -> DataFrame:
    """``word, n, class`` of all words but the seeds, each in the class that gains most.

    ``gains`` has what one occurrence adds to each class, by the classes before and after it.
    """
    shared = texts.sparkSession.sparkContext.broadcast((seeds, classes, gains))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kinds, _ = shared.value
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            word, around = (np.concatenate(column) for column in zip(*held))
            order = np.lexsort([around, word])
            word, around = word[order], around[order]
            first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (around[1:] != around[:-1])][:len(word)])
            return pa.RecordBatch.from_arrays(
                [pa.array(word[first].view(np.int64)), pa.array(around[first].astype(np.int32)),
                 pa.array(np.diff(first, append=len(word)))], ["word", "around", "n"])

        for batch in batches:
            for _, _, tokens, begins in _tokens(batch, 0):
                place = _places(tokens, known)
                of = kinds[place]
                around = _neighbours(of, begins) * KINDS + np.roll(of, -1)
                others = place == len(known)
                held.append((tokens[others], around[others]))
                size += len(tokens)
                if size >= FLUSH:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Takes rows in the order of their words; a word may go on in the next batch."""
        gain = shared.value[2]
        word, n, sums = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, CLASSES))

        def chosen(end: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(word[:end]), pa.array(n[:end]), pa.array(sums[:end].argmax(axis=1).astype(np.int32))], ["word", "n", "class"])

        for batch in batches:
            if not batch.num_rows:
                continue
            times = batch.column(2).to_numpy()
            word = np.concatenate([word, batch.column(0).to_numpy()])
            n = np.concatenate([n, times])
            sums = np.concatenate([sums, gain[batch.column(1).to_numpy()] * times[:, None]])
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            word, n, sums = word[first], np.add.reduceat(n, first), np.add.reduceat(sums, first, axis=0)
            yield chosen(-1)
            word, n, sums = word[-1:], n[-1:], sums[-1:]
        yield chosen(len(word))

    return (texts.select("text").mapInArrow(count, "word long, around int, n long")
            .repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, n long, class int"))


def learn_classes(texts: DataFrame) -> DataFrame:
    """``word, n, class`` for every word of ``texts``, text ends included."""
    counts = store(word_counts(texts), "word-counts")
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(SEEDS).toArrow().to_pandas()
    seeds = np.sort(top["word"].to_numpy(np.int64).view(np.uint64))
    pairs = neighbour_counts(texts, seeds)
    classes = exchange_classes(pairs, CLASSES)
    member = np.eye(KINDS)[classes]
    table = member.T @ pairs @ member + SMOOTHING
    # What a word adds to the measure of exchange_classes, if it is small against the class.
    near = np.log(table)
    size = np.log(table.sum(axis=1)) + np.log(table.sum(axis=0))
    gains = (near[:, None, :CLASSES] + near.T[None, :, :CLASSES] - size[:CLASSES]).reshape(KINDS * KINDS, CLASSES)

    rows = [(word, kind) for word, kind in zip(seeds.view(np.int64).tolist(), classes[:len(seeds)].tolist())] + [(int(END), ENDS)]
    seeded = texts.sparkSession.createDataFrame(rows, "word long, class int").join(counts, "word").select("word", "n", "class")
    return store(seeded.union(other_words(texts, seeds, classes, gains)), "word-classes")


@dataclass
class Common:
    """What tasks share of the most frequent words, sorted by their hashes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


def _common(words: DataFrame) -> tuple[Common, DataFrame]:
    """The ``COMMON`` most frequent words, and all others still distributed."""
    top = words.orderBy(F.desc("n"), "word").limit(COMMON).toArrow().to_pandas()
    rest = words.limit(0)
    if len(top) == COMMON:
        n, word = int(top["n"].iloc[-1]), int(top["word"].iloc[-1])
        rest = words.where((F.col("n") < n) | ((F.col("n") == n) & (F.col("word") > word)))
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Common(hashes[order], top["n"].to_numpy(np.int64)[order], top["class"].to_numpy(np.int64)[order]), rest


def _with(schema: StructType, columns: str) -> StructType:
    """``schema`` and more columns."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def tag(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``docs`` without its text and, added, ``n_tokens, n_known, log_counts, classes``.

    ``log_counts`` sums the logarithms of the words' smoothed counts; ``classes`` has
    one byte for each token.
    """
    keys = [c for c in docs.columns if c != "text"]
    common, rest = _common(words)
    shared = docs.sparkSession.sparkContext.broadcast(common)
    looked_up = _with(docs.select(*keys).schema, "n_tokens long, _known long, _counts double, _classes binary, _rare array<long>")
    rare_token = KINDS

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        logs, classes = np.append(np.log10(m.counts + SMOOTHING), 0.0), np.append(m.classes, rare_token)
        for batch in batches:
            for first, last, tokens, begins in _tokens(batch, len(keys)):
                at = np.searchsorted(m.words, tokens)
                at[np.append(m.words, np.uint64(0))[at] != tokens] = len(m.words)
                found = at < len(m.words)
                rare = np.concatenate([[0], np.cumsum(~found)])[begins]
                of = classes[at].astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[first:last] for i in range(len(keys))), pa.array(np.diff(begins)),
                     pa.array(np.add.reduceat(found.astype(np.int64), begins[:-1])),
                     pa.array(np.add.reduceat(logs[at], begins[:-1])),
                     pa.array([of[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~found].view(np.int64)))],
                    looked_up.names)

    looked = docs.select(*keys, "text").mapInArrow(look_up, looked_up)
    looked = store(looked.withColumn("_row", F.monotonically_increasing_id()), "looked-up-words")
    rare = (looked.select("_row", F.posexplode("_rare").alias("at", "word")).join(rest, "word").groupBy("_row")
            .agg(F.sum(F.log10(F.col("n") + SMOOTHING)).alias("_sum"), F.collect_list(F.struct("at", "class")).alias("_found")))
    n_known = F.col("_known") + F.coalesce(F.size("_found"), F.lit(0))
    known = (F.col("_counts") + F.coalesce("_sum", F.lit(0.0)) + (F.col("n_tokens") - n_known) * float(np.log10(SMOOTHING)))
    joined = looked.drop("_rare").join(rare, "_row", "left").select(
        *keys, "n_tokens", n_known.cast("long").alias("n_known"), known.alias("log_counts"), F.col("_classes").alias("classes"),
        F.coalesce("_found.at", F.array().cast("array<int>")).alias("_at"), F.coalesce("_found.class", F.array().cast("array<int>")).alias("_class"))
    tagged = joined.drop("_at", "_class").schema

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, classes, at, found = batch.columns
            filled = []
            for data, places, kinds in zip(classes, at, found):
                of = np.frombuffer(data.as_py(), np.uint8).copy()
                rare = np.flatnonzero(of == rare_token)
                of[rare] = UNSEEN
                of[rare[places.values.to_numpy()]] = kinds.values.to_numpy()
                filled.append(of.tobytes())
            yield pa.RecordBatch.from_arrays([*kept, pa.array(filled, pa.binary())], tagged.names)

    return store(joined.mapInArrow(fill, tagged), "tagged-texts")


def _sequences(batch: pa.RecordBatch, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The classes of all tokens of a batch, those before them, and where each text's begin."""
    texts = [np.frombuffer(data.as_py(), np.uint8) for data in batch.column(column)]
    begins = np.concatenate([[0], np.cumsum([len(of) for of in texts])]).astype(np.int64)
    classes = np.concatenate(texts).astype(np.int64)
    return classes, _neighbours(classes, begins), begins


def class_weights(tagged: DataFrame, words: DataFrame) -> np.ndarray:
    """log10 of each class after each other, over the size of the later class."""
    def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS * KINDS, np.int64)
        for batch in batches:
            if batch.num_rows:
                classes, before, _ = _sequences(batch, 0)
                total += np.bincount(before * KINDS + classes, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    table, size, members = np.zeros(KINDS * KINDS), np.zeros(KINDS), np.zeros(KINDS)
    for pair, n in tagged.select("classes").mapInArrow(moves, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        table[pair] = n
    for kind, n, different in words.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        size[kind], members[kind] = n, different
    table = table.reshape(KINDS, KINDS) + SMOOTHING
    return np.log10(table / table.sum(axis=1, keepdims=True)) - np.log10(size + SMOOTHING * (members + 1))


def score(tagged: DataFrame, words: DataFrame, weights: np.ndarray) -> DataFrame:
    """``tagged`` without its classes and, added, ``base_score, score, train_tokens``.

    ``base_score`` is the log10 probability by word counts alone, ``score`` the model's.
    """
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    keys = [c for c in tagged.columns if c != "classes"]
    schema = _with(tagged.select(*keys).schema, "_moves double")
    shared = tagged.sparkSession.sparkContext.broadcast(weights)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                classes, before, begins = _sequences(batch, len(keys))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(np.add.reduceat(shared.value[before, classes], begins[:-1]))], schema.names)

    whole = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return tagged.select(*keys, "classes").mapInArrow(sums, schema).select(
        *[k for k in keys if k != "log_counts"], (F.col("log_counts") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("log_counts") + F.col("_moves")).alias("score"), F.lit(total).cast("long").alias("train_tokens"))
