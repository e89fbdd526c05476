"""Small corpora, made up for the tests, with nulls, empty and long texts, copies and repeated rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMAS = {
    "documents": pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()),
                            ("source", pa.string()), ("n_chars", pa.int64()),
                            # Columns named like some that the operators add.
                            ("size", pa.string()), ("shard", pa.string()), ("component", pa.string())]),
    "pages": pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("text", pa.string())]),
    "labels": pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
}
ITEM = "which of the seven copper kettles on the northern shelf did the old clockmaster polish before dawn"


def documents() -> list[dict]:
    choose = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "ba ko mi tu re sa lo ne".split() for b in "la rin dos met pu vik".split()]
    text = lambda n: " ".join(choose.choice(vocabulary) for _ in range(n))
    rows = [text(choose.randint(60, 160)) for _ in range(120)]
    bad = [f"buy now {text(3)} buy now " * 20 + text(20) for _ in range(60)]
    original = text(200)
    near = original.split(" ")
    near[100] = "changed"
    license_text = f"{text(60)}\nReleased under the MIT License. {text(20)} GNU General Public License, {text(9)}"
    edited = ITEM.replace("copper", "brass").replace("did the", "did")
    odd = [None, "", " \t\n", "one two", "One TWO", original, original, " ".join(near), "İ K é 你好 世界 " + text(60),
           license_text, f"{text(70)} {ITEM} {text(40)}", f"{text(70)} {edited} {text(40)}", text(120_000),
           "line of words here\n" * 30]
    texts = rows + bad + odd
    out = [dict(doc_id=i, text=t, lang=("en", "de", None)[i % 3], source=("a", "b", "b", "b", None)[i % 5],
                n_chars=len(t or ""), size="x", shard="y", component="z") for i, t in enumerate(texts)]
    return out + [dict(out[5]), dict(out[5]), {**dict.fromkeys(out[0]), "text": "a document without an id"}]


def pages() -> list[dict]:
    article = "<article><h1>Rain &amp; wind</h1><p>It rained  for\nnine days,<br>then <b>it</b> stopped.</p></article>"
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
            f"<div class='sidebar'>Also read</div>{article}<footer>All rights</footer><script>x()</script></body></html>")
    html = [page, page, page, None, "", "", "<p>Only this</p>", "line\r\nbreaks\n\n\r\n</p>", "<div>" * 3000 + "deep", "é" * 5000]
    rows = [dict(page_id=i, url=f"http://host/a b{i}\n", html=h, text="other") for i, h in enumerate(html)]
    return rows + [dict(rows[0])]


def write(folder, name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), f"{folder}/{name}.parquet")


@pytest.fixture(scope="session")
def tables() -> dict[str, list[dict]]:
    docs = documents()
    labels = [dict(doc_id=i, quality=int(i < 120)) for i in range(180)] + [dict(doc_id=1, quality=1), dict(doc_id=None, quality=1)]
    items = [dict(item_id=1, text=ITEM), dict(item_id=2, text="an item that no text in this small corpus holds anywhere"),
             dict(item_id=3, text=None), dict(item_id=None, text=ITEM), dict(item_id=4, text="two words")]
    return {"documents": docs, "pages": pages(), "labels": labels, "benchmark": items}


@pytest.fixture(scope="session")
def corpus(tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        write(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write(folder, name, [])
    return str(folder)
