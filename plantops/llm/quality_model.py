"""A text classifier over learned word and subword vectors.

Every word, pair of neighbouring words and run of three or four bytes has a
vector, found by a hash. A text's vector is the mean over all of them; a softmax
layer turns it into the probability of each label. Stochastic gradient descent
learns the vectors and the layer together from labelled texts.

Since scoring is linear up to the softmax, a fitted model is kept as one number a
bucket: its vector times the difference between the layer's two rows. Scoring a
text means averaging those numbers over all of it.

Training sees at most ``max_texts`` labelled texts, the first ones in the order of
a hash of their ids, so the model is small and the same on every run.

Odd input: null and empty texts get the score of an average text. A document
labelled twice has its lower label. Without any labelled texts, all score 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.llm import textwords

BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS, RATE = 6, 4.0
_MIX = np.uint32(0x9E3779B1)
_SHIFT32 = np.uint32(32 - BUCKET_BITS)
_SHIFT64 = np.uint64(64 - BUCKET_BITS)
# A word that repeats the one before is a feature of its own, whatever the word.
_AGAIN = np.uint64(0x5851F42D4C957F2D)


def features(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Kinds of features of a block: ``buckets``, and where those of each text begin and end."""
    words, bounds = textwords.word_hashes(data, ends, lower=False)
    yield (words >> _SHIFT64).astype(np.int32), bounds[:-1], bounds[1:]
    pairs = np.where(words[1:] == words[:-1], _AGAIN, textwords.mix(words[:-1] * np.uint64(3) + words[1:]))
    last = np.maximum(bounds[1:] - 1, bounds[:-1])
    yield (pairs >> _SHIFT64).astype(np.int32), np.minimum(bounds[:-1], last), last
    run = data[:-1].astype(np.uint32) * np.uint32(257) + data[1:] if len(data) > 1 else np.zeros(0, np.uint32)
    for size in (3, 4):
        if len(data) >= size:
            run = run[:len(data) - size + 1] * np.uint32(257) + data[size - 1:]
            last = np.maximum(ends[1:] - size + 1, ends[:-1])
            begin = np.minimum(ends[:-1], len(run))
            yield ((run * _MIX) >> _SHIFT32).astype(np.int32), begin, np.minimum(last, len(run))


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> tuple[np.ndarray, float]:
    """One weight a bucket and the bias, learned from whole texts with labels 0 and 1."""
    rows = []
    for _, _, data, ends in textwords.blocks(texts):
        kinds = list(features(data, ends))
        for i in range(len(ends) - 1):
            found = np.concatenate([buckets[a[i]:b[i]] for buckets, a, b in kinds])
            bucket, count = np.unique(found, return_counts=True)
            rows.append((bucket, (count / max(len(found), 1)).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = random.permutation(len(rows))
        i = order[step % len(rows)]
        bucket, share = rows[i]
        rate = np.float32(RATE * (1 - step / steps))
        text = share @ vectors[bucket]
        logits = layer @ text + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = error @ layer
        layer -= rate * 0.5 * np.outer(error, text)
        bias -= rate * 0.02 * error
        # A text's features share one gradient; scaled so that rare and common texts move alike.
        vectors[bucket] -= np.outer(rate * share / max(float(share @ share), 1e-6) * 0.1, back)
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 2000) -> tuple[np.ndarray, float]:
    """The model for ``labels`` (``doc_id, label``) on the texts of ``docs``."""
    chosen = (labels.where("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    # At most max_texts ids go to every task, and as many texts to the one that trains.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches])
        rows = rows.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")
        if len(rows):
            weights, bias = train(pa.array(rows["text"], pa.large_string()), rows["label"].to_numpy(int))
            yield pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    model = sample.repartition(1).mapInPandas(learn, "weights binary, bias double").first()
    if model is None:
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    return np.frombuffer(bytes(model.weights), "<f4"), model.bias


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id, score`` for every row: the probability of label 1 for the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for first, last, data, ends in textwords.blocks(batch.column(1)):
                total, count = np.zeros(last - first), np.zeros(last - first)
                for buckets, a, b in features(data, ends):
                    sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                    total += sums[b] - sums[a]
                    count += b - a
                logit = total / np.maximum(count, 1) + bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(1 / (1 + np.exp(-logit)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")
