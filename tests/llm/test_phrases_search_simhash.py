"""Collocations, ranked search and SimHash groups against plain versions on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
import xxhash

from plantops.llm import collocations as phrases
from plantops.llm import lexical_search, simhash

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with repeated phrases, copies and odd ones."""
    choose = random.Random(8)
    words = "New York city of light and Shadow the river runs past old mills".split()
    text = lambda: " ".join(choose.choice(words) + choose.choice(["", "", "", ",", ".\n"]) for _ in range(choose.randint(1, 60)))
    rows = [(i, text(), ("en", "fr", None)[i % 3]) for i in range(150)]
    rows += [(i + 1000, text + " und more", lang) for i, text, lang in rows[:40]]
    return rows + [(2000, None, "en"), (2001, "", None), (2002, "one", "en"), (2003, "one two", "en"),
                   (3, rows[3][1], "en"), (4, rows[5][1], "en"), (None, rows[7][1], "fr"), (None, None, "xx"),
                   (2004, "New York. new york, NEW\tYORK new york", "en"), (2005, "é È ß.x\x1fy " * 30, "de")]


def _frame(spark, rows):
    named = [(i, text, lang, "x") for i, text, lang in rows]
    return spark.createDataFrame(named, "doc_id long, text string, lang string, score string").repartition(3)


def _plain_collocations(rows, size, least, share, limit):
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, size + 1):
                count.update((lang or "und", tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    found = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    covered = set()
    for (lang, words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                if a >= share * count[lang, words[i:i + k]]:
                    covered.add((lang, words[i:i + k]))
    ranked = []
    for (lang, words), a in found.items():
        if (lang, words) not in covered:
            cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((math.floor(Fraction(10**6 * a * a, l * r)), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((lang, -score, -a, " ".join(words).encode(), l, r))
    result, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(ranked):
        rank[lang] += 1
        if rank[lang] <= limit:
            result.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return result


@pytest.mark.parametrize("size, least, limit", [(3, 3, 2000), (4, 2, 15), (2, 2, 40)])
def test_collocations_equal_plain_counts(spark, texts, size, least, limit):
    found = phrases.collocations(_frame(spark, texts), size, least, 0.5, limit).collect()
    assert sorted(map(tuple, found)) == sorted(_plain_collocations(texts, size, least, 0.5, limit))


def test_collocation_windows_leave_in_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_WINDOWS", 50)
    found = phrases.collocations(_frame(spark, texts), 3, 3).collect()
    assert sorted(map(tuple, found)) == sorted(_plain_collocations(texts, 3, 3, 0.5, 2000))


def _plain_ranking(rows, items, limit):
    terms = lambda text: re.findall("[^\x00-/:-@[-`{-\x7f]+", (text or "").translate(CAPITALS))
    docs = [(i, Counter(terms(text))) for i, text, _ in rows]
    N, L = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(term for _, c in docs for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    result = []
    for item, asked in wanted.items():
        scored = []
        for i, c in docs:
            m = 50 + 50 * sum(c.values()) * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in asked if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        result += [(item, rank, None if none else i, -score)
                   for rank, (score, none, i) in enumerate(sorted(scored)[:limit], 1)]
    return result


@pytest.mark.parametrize("limit, step, items_at_once", [(50, 256, 1000), (5, 2, 3)])
def test_ranked_search_equals_scoring_every_document(spark, texts, monkeypatch, limit, step, items_at_once):
    monkeypatch.setattr(lexical_search, "STEP", step)
    monkeypatch.setattr(lexical_search, "ITEMS", items_at_once)
    items = [(i, text) for i, text, _ in texts[:12]] + [(20, None), (21, "nowhere-found"), (None, "one two"), (2, "york"),
                                                        (3, texts[3][1])]
    found = lexical_search.rank_documents(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), limit)
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(_plain_ranking(texts, items, limit), key=key)


def _plain_fingerprint(text):
    words = re.findall("[^ \t-\r]+", (text or "").translate(CAPITALS))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def _plain_groups(values, ids, distance):
    """The least id of each row's component; rows are linked by close values and equal ids."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= distance or ids[i] is not None and ids[i] == ids[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    return [least[g] for g in group]


def test_simhash_groups_equal_comparing_all(spark, texts):
    prints = [_plain_fingerprint(text) for _, text, _ in texts]
    ids = [i for i, _, _ in texts]
    expected = [(i, f"{p:016x}", c) for i, p, c in zip(ids, prints, _plain_groups(prints, ids, 3))]
    found = simhash.simhash_groups(_frame(spark, texts)).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("chunk", [4096, 7])
def test_close_links_join_what_comparing_all_joins(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    draw = random.Random(5)
    values = set()
    for _ in range(30):
        value = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 40])):
            values.add(value - (1 << 64) if value >> 63 else value)
            value ^= sum(1 << draw.randrange(64) for _ in range(draw.choice([1, 3, 4])))
            value &= (1 << 64) - 1
    values = sorted(values)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r["node"], r["other"]) for r in simhash.close_links(frame, 3).collect()]
    unsigned = [v & (1 << 64) - 1 for v in values]
    assert all(bin(unsigned[values.index(a)] ^ unsigned[values.index(b)]).count("1") <= 3 for a, b in links)
    root = {v: v for v in values}
    for a, b in links:
        old, new = root[a], root[b]
        root = {v: new if r == old else r for v, r in root.items()}
    expected = _plain_groups(unsigned, values, 3)
    assert len(set(root.values())) == len(set(expected))
    assert len({(root[v], e) for v, e in zip(values, expected)}) == len(set(expected))


def test_empty_tables(spark):
    docs = _frame(spark, [])
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert phrases.collocations(docs).count() == 0
    assert simhash.simhash_groups(docs).count() == 0
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(_frame(spark, [(1, "a b", "en")]), items.limit(0)).count() == 0
