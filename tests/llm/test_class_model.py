"""The class-based language model against plain arithmetic, and the classes of words it has rarely seen."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plantops.llm import class_lm, textwords


def _hash(word: str) -> int:
    if word == "\n":
        return int(class_lm.END)
    data = np.frombuffer(word.encode(), np.uint8)
    return int(textwords.word_hashes(data, np.array([0, len(data)]))[0].view(np.int64)[0])


@pytest.fixture(scope="module")
def rows():
    """Made-up sentences in which a noun always stands between an article and a verb."""
    choose = random.Random(2)
    nouns, verbs = [f"noun{i}" for i in range(60)], [f"verb{i}" for i in range(60)]
    sentence = lambda: f"{choose.choice(['the', 'a'])} {choose.choice(nouns[:1] * 60 + nouns)} {choose.choice(verbs[:1] * 60 + verbs)}"
    texts = [" ".join(sentence() for _ in range(choose.randint(1, 40))) for _ in range(120)]
    return [(i, i % 10 == 0, text) for i, text in enumerate(texts + ["never seen words", "", None, "the unknown verb1"])]


@pytest.mark.parametrize("common", [1 << 17, 20])
def test_score_equals_plain_class_model(spark, rows, monkeypatch, common):
    monkeypatch.setattr(class_lm, "COMMON", common)
    monkeypatch.setattr(class_lm, "SEEDS", 12)
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").repartition(3)
    words = class_lm.learn_classes(docs.where("not held_out"))
    tagged = class_lm.tag(docs, words)
    found = class_lm.score(tagged, words, class_lm.class_weights(tagged.where("not held_out"), words)).collect()

    known = {row.word: (row.n, row["class"]) for row in words.collect()}
    tokens = {i: [_hash(w) for w in (text or "").split()] + [_hash("\n")] for i, _, text in rows}
    counts = Counter(t for i, held_out, _ in rows if not held_out for t in tokens[i])
    assert {word: n for word, (n, _) in known.items()} == counts
    kind = lambda token: known.get(token, (0, class_lm.UNSEEN))[1]
    pairs, size, members = Counter(), Counter(), Counter(kind for _, kind in known.values())
    for n, k in known.values():
        size[k] += n
    for i, held_out, _ in rows:
        if not held_out:
            pairs.update(zip([class_lm.ENDS] + [kind(t) for t in tokens[i]], [kind(t) for t in tokens[i]]))
    after = Counter()
    for (a, _), n in pairs.items():
        after[a] += n
    for row in found:
        expected, before = 0.0, class_lm.ENDS
        for t in tokens[row.doc_id]:
            k = kind(t)
            expected += math.log10((pairs[before, k] + 0.1) / (after[before] + 0.1 * class_lm.KINDS))
            expected += math.log10((counts[t] + 0.1) / (size[k] + 0.1 * (members[k] + 1)))
            before = k
        assert math.isclose(row.score, expected, rel_tol=1e-9)
        assert row.n_known == sum(t in counts for t in tokens[row.doc_id])


def test_words_outside_the_seeds_join_the_class_of_their_like(spark, rows, monkeypatch):
    monkeypatch.setattr(class_lm, "SEEDS", 12)
    monkeypatch.setattr(class_lm, "FLUSH", 500)
    words = class_lm.learn_classes(spark.createDataFrame([(text,) for _, _, text in rows[:120]], "text string"))
    kinds = {row.word: row["class"] for row in words.collect()}
    nouns = {kinds[h] for i in range(60) if (h := _hash(f"noun{i}")) in kinds}
    verbs = {kinds[h] for i in range(60) if (h := _hash(f"verb{i}")) in kinds}
    assert not nouns & verbs
