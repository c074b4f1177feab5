import random

import pytest

from learnlog.llm import shingle_join
from learnlog.llm.components import components
from learnlog.llm.shingle_join import near_copies, possibly_in

SCHEMA = "doc_id long, text string, component string"


def brute_force(rows):
    sets = {}
    for doc, text, _ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        n = max(1, len(words) - 4)
        sets[doc] = {tuple(words[i:i + 5]) for i in range(n)} if words else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def made_up_texts():
    """Groups of near copies, copies of copies, a passage that many texts quote, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "One\ttwo", "one two", "a b c d", "a b c d e", "É é", "ß " * 30]
    for size in [8, 20, 60, 200, 700]:
        for _ in range(6):
            text = [word() for _ in range(size)]
            for _ in range(7):
                texts.append(" ".join(text))
                text = list(text)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    text[rng.randrange(size)] = word()
    texts += [" ".join([word() for _ in range(rng.randint(0, 30))] + passage) for _ in range(40)]
    rng.shuffle(texts)
    return [(i * 7, t, "x") for i, t in enumerate(texts)]


def test_same_classes_as_comparing_all_pairs(spark):
    rows = made_up_texts()
    got = {r.doc: (r.n_shingles, r.component) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_large_group_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("learnlog.llm.shingle_join.BLOCK", 5)
    rows = made_up_texts()
    got = {r.doc: (r.n_shingles, r.component) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_common_phrases_do_not_chain_texts_into_one_group(spark, monkeypatch):
    # Texts made up of phrases that all recur elsewhere, and an altered copy of every tenth text.
    rng = random.Random(8)
    phrases = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12)) for _ in range(900)]
    texts = [rng.sample(phrases, 20) for _ in range(600)]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)]
    rows += [(1000 + i, " ".join(texts[i][:-1]), "x") for i in range(0, 600, 10)]
    seen = []
    compare = shingle_join.verified_links

    def watched(docs, groups, *rest):
        seen.append(groups.groupBy("component").count().agg({"count": "max"}).first()[0])
        return compare(docs, groups, *rest)

    monkeypatch.setattr(shingle_join, "verified_links", watched)
    want = brute_force(rows)
    for block, largest in [(4096, range(600, 661)), (100, range(2, 20))]:
        monkeypatch.setattr(shingle_join, "BLOCK", block)
        got = {r.doc: (r.n_shingles, r.component) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == want
        assert seen.pop() in largest
    assert sum(d != c for d, (_, c) in want.items()) == 60


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f", "x")] * 3 + [(2, "A b c d e\nf", None)]
    got = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc, r.n_shingles, r.component) for r in got) == [(1, 2, 1)] * 3 + [(2, 2, 1)]
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("pairs,want", [
    ([(i, i + 1) for i in range(1, 40)], {i: 1 for i in range(1, 41)}),
    ([(9, i) for i in range(10, 40)] + [(5, 39), (3, 3)], {3: 3, 5: 5, 9: 5} | {i: 5 for i in range(10, 40)}),
])
def test_components(spark, pairs, want):
    assert {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()} == want


def test_id_map_spares_most_other_rows_and_loses_none(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "_doc")
    wanted = rows.where("_doc % 50 = 0")
    left = {r[0] for r in possibly_in(rows, wanted, "_doc").collect()}
    assert {r[0] for r in wanted.collect()} <= left
    assert len(left) < 250
    assert possibly_in(rows, wanted.limit(0), "_doc").isEmpty()
