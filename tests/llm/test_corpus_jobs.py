"""Each corpus job against a plain Python version of what it promises."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from plantops.llm import licenses, near_duplicates, quality_rules, queries, warc
from plantops.llm.decontaminate import drop_leaked, find_leaks
from plantops.llm.html_text import main_text
from plantops.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.conftest import ITEM

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(row) -> int:
    return -1 if row["doc_id"] is None else row["doc_id"]


def remainder(doc_id, n: int):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {key(row): row["text"] or "" for row in tables["documents"]}


def test_quality_verdicts_count_words_lines_and_repeats(spark, corpus, texts, tables):
    rows = queries.quality_verdicts(spark, corpus).collect()
    assert len(rows) == len(tables["documents"])
    for row in rows:
        text = texts[key(row)]
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    kept = {row.doc_id for row in rows if row.kept}
    assert len(kept & set(range(120))) >= 114


def test_near_duplicates_match_all_pairs(spark, corpus, texts, tables):
    rows = queries.near_duplicates(spark, corpus).collect()
    assert len(rows) == len(tables["documents"])
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    for row in rows:
        assert row.n_shingles == len(sets[key(row)])
        if row.doc_id is not None:
            assert row.component_id == component[row.doc_id] and row.kept == (row.doc_id == row.component_id)
    assert sum(row.component_id == 185 for row in rows) == 3


def test_license_report_finds_every_phrase(spark, corpus, texts, tables):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rows = queries.license_report(spark, corpus).collect()
    assert len(rows) == len(tables["documents"])
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[key(row)].translate(LOWER))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                 if words[i:i + phrase.count(" ") + 1] == phrase.split(" ")]
        starts = [i for i, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices_are_found_with_one_changed_word(spark):
    names = set(licenses.NAMES) | {"cc", "by"}
    docs, expected = [], {}
    for notice, label in licenses.NOTICES.items():
        words = notice.split(" ")
        for i in range(1, len(words) - 1):
            if words[i] not in names:
                expected[len(docs)] = label
                docs.append((len(docs), " ".join(["so", *words[:i], "changed", *words[i + 1:], "then"])))
    others = ["Licensed under CC BY-SA 3.0", "Licensed under the Apache License 2.0", "Released under the BSD license",
              "Licensed under the GNU license version 2.0", "This work is licensed under the Mozilla Public License version 3"]
    docs += [(1000 + i, text) for i, text in enumerate(others)]
    found = defaultdict(set)
    for row in licenses.license_spans(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"]).collect():
        if not row.exact:
            found[row.doc_id].add(row.label)
    assert all(label in found[i] for i, label in expected.items())
    assert [found[1000 + i] for i in range(len(others))] == [{"cc-by-sa"}, {"apache-2.0"}, set(), set(), set()]


def test_quality_rules_reach_languages_with_few_labels(spark):
    # Made-up texts: the last of each language repeats its words.
    good = " ".join(f"word{i}" for i in range(60))
    sizes = {"en": 900, "fr": 40, "de": 35, "es": 30, "it": 0}
    docs = [(f"{lang}{i}", good, lang) for lang, n in sizes.items() for i in range(n)]
    docs += [(f"{lang}-junk", "buy this now " * 40, lang) for lang in sizes]
    labels = spark.createDataFrame([(doc_id, 1) for doc_id, text, _ in docs if text == good], "doc_id string, quality int")
    for langs in (list(sizes), ["en", "fr"], ["en", "it"]):
        rows = spark.createDataFrame([doc for doc in docs if doc[2] in langs], "doc_id string, text string, lang string")
        kept = {row.doc_id for row in quality_rules.keep_good(rows, labels).collect()}
        assert kept == {doc_id for doc_id, text, lang in docs if text == good and lang in langs}


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, corpus, texts, tables):
    rows = queries.shard_documents(spark, corpus, n_shards=5).collect()
    assert len(rows) == len(tables["documents"])
    shards, slots, size, home = Counter(), defaultdict(list), defaultdict(int), defaultdict(set)
    for row in rows:
        data = texts[key(row)].encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        shards[row.shard] += row.size
        slots[row.shard].append(row.slot)
        home[data].add(row.shard)
        size[data] += row.size
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in home.values())
    assert max(shards.values()) <= max(max(size.values()), sum(shards.values()) / 5) + sorted(size.values())[-2]


def test_mix_meets_its_targets(spark, corpus, texts, tables):
    rows = queries.source_mix(spark, corpus).collect()
    assert len(rows) == len(tables["documents"])
    source = {key(row): row["source"] for row in tables["documents"]}
    sizes, taken, target, longest = Counter(), Counter(), {}, Counter()
    for row in rows:
        assert row.size == len(WORD.findall(texts[key(row)])) and row.taken <= 2 * row.size
        name = source[key(row)]
        sizes[name] += row.size
        taken[name] += row.taken
        target[name] = row.target
        longest[name] = max(longest[name], row.size)
    wanted, left, free = {}, 1.5 * sum(sizes.values()), {"a": 3, "b": 1, None: 2}
    while free:
        share = left / sum(free.values())
        full = [name for name in free if share * free[name] > 2 * sizes[name]]
        wanted |= {name: 2 * sizes[name] if full else share * free[name] for name in full or free}
        left -= sum(wanted[name] for name in full)
        free = {name: weight for name, weight in free.items() if full and name not in full}
    for name in wanted:
        assert math.isclose(target[name], wanted[name], rel_tol=1e-9)
        assert abs(taken[name] - wanted[name]) <= longest[name] / 2  # copies are whole
    again = {(row.doc_id, row.taken) for row in queries.source_mix(spark, corpus).collect()}
    assert again == {(row.doc_id, row.taken) for row in rows}


def test_language_scores_by_counts_and_by_classes(spark, corpus, texts, tables):
    rows = queries.language_scores(spark, corpus).collect()
    tokens = {d: WORD.findall(text.translate(LOWER)) + ["\n"] for d, text in texts.items()}
    counts = Counter()
    for row in tables["documents"]:
        if remainder(row["doc_id"], 10) != 0:
            counts.update(tokens[key(row)])
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(tables["documents"])
    for row in rows:
        words = tokens[key(row)]
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.held_out == (remainder(row.doc_id, 10) == 0)
        assert math.isclose(row.base_score, expected, rel_tol=1e-9) and -math.inf < row.score < 0


def test_quality_scores_tell_held_out_labels_apart(spark, corpus, tables):
    rows = queries.quality_scores(spark, corpus).collect()
    assert len(rows) == len(tables["documents"])
    right = []
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
        assert row.held_out == (remainder(row.doc_id, 5) == 0)
        if row.held_out and row.doc_id < 180:
            right.append(row.predicted == int(row.doc_id < 120))
    assert len(right) > 20 and sum(right) >= 0.9 * len(right)


def test_archives_return_every_page(spark, corpus, tables):
    rows = queries.archive_pages(spark, corpus).collect()
    pages = {row["page_id"]: (row["html"] or "").encode() for row in tables["pages"]}
    last = {payload: page_id for page_id, payload in sorted(pages.items())}
    assert sorted(row.page_id for row in rows) == sorted(row["page_id"] for row in tables["pages"])
    for row in rows:
        payload, original = pages[row.page_id], last[pages[row.page_id]]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (
            ("response", None) if row.page_id == original else ("revisit", original))


def test_pages_without_an_id_revisit_the_one_that_has_one(spark, tmp_path):
    rows = [(None, "a"), (5, "a"), (None, "a"), (3, "a"), (None, "b"), (7, "c")]
    pages = spark.createDataFrame([(page_id, "http://host", html) for page_id, html in rows],
                                  "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), f"{tmp_path}/archives")
    found = [(row.page_id, row.record_type, row.refers_to, row.payload and bytes(row.payload).decode())
             for row in warc.read_archives(spark, f"{tmp_path}/archives").collect()]
    assert sorted(found, key=str) == sorted([
        (None, "revisit", 5, None), (5, "response", None, "a"), (None, "revisit", 5, None), (3, "revisit", 5, None),
        (None, "response", None, "b"), (7, "response", None, "c")], key=str)


def test_page_texts_hold_the_article_alone(spark, corpus, tables):
    rows = {row.page_id: row for row in queries.page_texts(spark, corpus).collect()}
    assert rows[0].text == "Rain & wind\nIt rained for nine days,\nthen it stopped."
    assert [rows[i].text for i in (3, 4, 6, 8)] == ["", "", "Only this", "deep"]
    assert rows[9].n_chars == 5000 and len(rows) == 10


def test_page_text_keeps_all_blocks_of_a_split_article():
    # Made-up pages.
    block = lambda *names: "".join(f"<p>{name} {'x' * 299}</p>" for name in names)
    firsts = lambda html: [line.split(" ")[0] for line in main_text(html).split("\n")]
    links = "<div><a href='/a'>Elsewhere on this site</a> <a href='/b'>More of the same</a></div>"
    split = (f"<body>{links}<div><h1>Title of forty characters or thereabouts</h1></div><div>{block('a', 'b', 'c')}</div>"
             f"<p>Short.</p>{links}<div>{block('d', 'e')}</div><div>Imprint</div></body>")
    assert firsts(split) == ["Title", "a", "b", "c", "Short.", "d", "e"]
    assert firsts(split.replace("<body>", "").replace("</body>", "")) == ["Title", "a", "b", "c", "Short.", "d", "e"]
    parts = f"<body>{links}<article>{block('a', 'b')}</article><div>Advice</div><article><p>Last words</p></article></body>"
    assert firsts(parts) == ["a", "b", "Last"]


def test_page_text_keeps_the_header_of_an_article():
    # A made-up page.
    page = ("<body><header><h1>The Daily Site</h1></header><article><header class='entry-header'><h1>Title</h1><p>Lead</p>"
            f"</header><p>{'word ' * 60}</p><footer>Tags</footer></article></body>")
    assert main_text(page) == "\n".join(["Title", "Lead", " ".join(["word"] * 60)])


def test_stray_end_tags_take_no_time():
    started = time.process_time()
    assert main_text("<div>" * 20_000 + "deep" + "</section></p>" * 50_000) == "deep"
    assert time.process_time() - started < 5


def test_page_text_survives_wrappers_named_like_side_parts():
    # Made-up pages.
    text, side = f"<p>{'word ' * 60}</p>", "<div class='sidebar'><p>Also on this site</p></div>"
    article = " ".join(["word"] * 60)
    for wrapper in ("div class='content has-sidebar'", "div class='elementor-widget-container'", "form action='/'"):
        for tag in ("article", "div"):
            page = f"<body><{wrapper}><{tag}>{text}{text}</{tag}>{side}</{wrapper.split(' ')[0]}></body>"
            assert main_text(page) == f"{article}\n{article}"
    widget = f"<div class='widget'>{text}</div>"
    assert main_text(f"<body>{widget * 3}{side}</body>") == "\n".join([article] * 3)
    comments = f"<div class='comments'>{'<p>I do not agree with any of this at all.</p>' * 20}</div>"
    assert main_text(f"<body><div>{text}</div>{comments}</body>") == article


def test_leaks_are_found_verbatim_and_edited(spark, corpus, texts):
    found = {(row.doc_id, row.item_id): row for row in queries.benchmark_leaks(spark, corpus).collect()}
    assert set(found) == {(190, 1), (191, 1)}
    assert found[190, 1].score == 1.0 > found[191, 1].score >= 0.5
    assert texts[190].split(" ")[found[190, 1].first_word:found[190, 1].last_word + 1] == ITEM.split(" ")


def test_an_edited_item_is_found_however_often_it_stands_in_the_corpus(spark):
    # Made-up words; every fifth word of the item is changed in the copies.
    item = [f"word{i}" for i in range(40)]
    edited = " ".join("changed" if i % 5 == 2 else word for i, word in enumerate(item))
    copies = [(i, f"{'before ' * (i + 1)}{edited} after") for i in range(100)]
    phrases = [(100 + i, f"text {i} has word3 word4 word5 in passing") for i in range(100)]
    docs = spark.createDataFrame(copies + phrases, "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((row.doc_id, row.first_word, row.last_word) for row in found) == [(i, i + 1, i + 40) for i in range(100)]
    assert {row.score for row in found} == {0.7}


def test_columns_with_dots_in_their_names_are_kept(spark):
    docs = spark.createDataFrame([(f"some text {ITEM}", 1, "x"), ("another text", 2, "y")], ["text", "doc_id", "a.b"])
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    kept = drop_leaked(docs, items)
    assert kept.columns == docs.columns and [tuple(row) for row in kept.collect()] == [("another text", 2, "y")]


def test_pipeline_keeps_clean_documents_once(spark, corpus, tables):
    rows = corpus_pipeline.run(spark, corpus).collect()
    kept = {row.doc_id for row in rows}
    assert not kept & {186, 187, 190, 191}
    assert set(tables["documents"][0]) <= set(rows[0].asDict())
    clean = set(range(120))
    copies = Counter(row.doc_id for row in rows)
    assert len(kept & clean) >= 0.5 * len(clean) and max(copies.values()) <= 2
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("job", [
    queries.quality_verdicts, queries.near_duplicates, queries.license_report, queries.shard_documents,
    queries.source_mix, queries.language_scores, queries.quality_scores, queries.archive_pages, queries.page_texts,
    queries.benchmark_leaks, corpus_pipeline.run])
def test_empty_tables_give_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_near_duplicates_are_linked_through_shared_ids(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (7, b), (9, c), (None, c), (None, a), (9, " ")], "doc_id long, text string")
    found = {(row.doc_id, row.n_shingles): row.component_id for row in near_duplicate_groups(docs).collect() if row.doc_id}
    assert found == {(3, 36): 3, (5, 36): 3, (7, 36): 3, (9, 36): 9, (9, 0): 9}
    kept = drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id, row.text) for row in kept) == [(3, a), (5, b), (9, " "), (9, c)]


def test_near_duplicates_in_large_buckets_match_all_pairs(spark, monkeypatch):
    # Made-up words: all texts share a passage of half their length; copies differ in 0 to 12 words.
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 7)
    passage = [f"common{i}" for i in range(100)]
    texts = []
    for original in range(12):
        words = passage + [f"own{original}x{i}" for i in range(100)]
        for copy in range(5):
            texts.append([f"new{copy}" if i % 17 == 5 and i < 17 * 3 * copy else word for i, word in enumerate(words)])
    sets = [{tuple(words[i:i + 5]) for i in range(196)} for words in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_duplicate_groups(docs).collect()}
    assert 12 < len(set(component)) < 60 and found == dict(enumerate(component))
    classes = near_duplicates.text_sets(docs).withColumnRenamed("doc_id", "node")
    links = near_duplicates.candidate_links(classes, 0.85).collect()
    assert links and all(row.node // 5 == row.other // 5 for row in links)
