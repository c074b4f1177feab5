"""Benchmark passages against a search of all words, on texts made up here."""

import random
import re
from hashlib import sha256

from learnlog.llm import jobs
from learnlog.llm.contamination import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id string, text string, doc string, item string", "item_id long, text string, words string"


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(window, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found - {"None"})


def test_same_as_searching_everywhere(spark):
    rng = random.Random(7)
    vocabulary = ["the", "of", "É", "日本", "x1", "a", "Ω𝛼"] + [f"w{i}" for i in range(12)]
    text = lambda n: "".join(rng.choice(vocabulary).upper() + rng.choice([" ", ", ", "\n", "-", "_"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 11, 30]) + 4)) for i in range(60)]
    items += [(61, "zz"), (62, "zz yy"), (63, "zz yy xx vv"), (64, None), (65, " .. "), (None, "nameless words"), (1, "second text under this id"), items[0]]
    docs = [(str(i), text(rng.randint(0, 80))) for i in range(100)]
    for i in range(150):
        own = words_of(rng.choice(items)[1])
        at = rng.randint(0, len(own) // 2)
        part = " ".join(own[at:at + rng.randint(5, 40)])
        docs.append((f"p{i}", text(rng.randint(0, 30)) + part + " " + text(rng.randint(0, 12)) + part.replace(" ", "\t")))
    docs += [("n", None), ("e", ""), ("s", "zz"), ("t", "yy zz yy xx"), ("u", "nameless, words"), ("v", "x" * 100_000), ("same", "zz"), ("same", "none"), (None, "zz yy"), (None, "zz yy")]
    got = contamination(spark.createDataFrame([(*d, "", "") for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)).collect()
    key = lambda row: (row[0] or "", *row[1:])
    assert sorted(map(tuple, got), key=key) == sorted([(i, *by_search(t, items)) for i, t in docs], key=key)
    assert sum(r.n_hit > 0 for r in got) > 50


def test_no_rows(spark):
    docs, items = spark.createDataFrame([("1", "a b c", "", "")], DOCS), spark.createDataFrame([(1, "a b c", "")], ITEMS)
    assert contamination(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in contamination(docs, items.limit(0)).collect()] == [("1", 3, 0, [])]


def test_report(spark):
    docs = spark.createDataFrame([("1", "x a b c", "", ""), ("2", None, "", "")], DOCS)
    items = spark.createDataFrame([(10, "a b", ""), (9, "B c", "")], ITEMS)
    got = {r.doc_id: tuple(r)[1:] for r in jobs.contamination_report(docs, items).collect()}
    assert got == {"1": (4, 3, 2, sha256(b"10,9").hexdigest(), True), "2": (0, 0, 0, sha256(b"").hexdigest(), False)}
