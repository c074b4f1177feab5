"""Operators on document tables, on small rows made up here."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from learnlog.llm import exact_copies, language, mixing, quality
from learnlog.llm.pieces import PieceTransducer, encoded

# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, rate double, doc string, size long"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def frame(spark, rows):
    return spark.createDataFrame([(*r, *[None] * (7 - len(r))) for r in rows], SCHEMA)


def test_exact_copies_of_odd_texts(spark):
    texts = ["a b", "ab", " a\tb\n", None, "", " ", "é", "a\u00a0b", "x" * 100_000, "x" * 100_000 + " ", "ab"]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc: r for r in exact_copies.exact_copies(frame(spark, rows), capacity=2).collect()}
    bare = [re.sub(r"[\x20\x09-\x0D]+", "", t or "") for t in texts]
    for i, t in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == t]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size) == (keep, len(group))
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    left = exact_copies.without_copies(frame(spark, [*rows, rows[2], (None, "ab")]))
    assert left.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" double", "").split(", ")
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in left.collect()) == [-1, 2, 5, 6, 7, 9]
    assert exact_copies.exact_copies(frame(spark, [])).collect() == []


def test_index_buckets_hold_no_more_than_their_capacity(spark):
    index, _ = exact_copies.build_index(frame(spark, [(i, f"t{i}") for i in range(500)]), capacity=40)
    held = index.groupBy("bucket").count().collect()
    assert len(held) > 12 and max(r["count"] for r in held) <= 40


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 900]), None, rng.choice(["a", "b", "b", "b", "B", None])) for i in range(600)]
    report = mixing.mix_report(frame(spark, [*rows, (600, None, None, "nothing")])).toPandas()
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[3] == s) for s in ["B", "a", "b", None]}
    weight, full, total = {"B": 5, "a": 2, "b": 1, None: 2}, set(), 1.5 * sum(sizes.values())
    # The empty source takes the fourth turn (5) and null the fifth (2).
    while True:
        level = (total - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in sizes if s not in full)
        more = {s for s in sizes if s not in full and level * weight[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    report["words"] = report["copies"] * report["size"]
    for source, size in sizes.items():
        mine = report[report["doc"].isin([r[0] for r in rows if r[3] == source])]
        assert mine["target"].iloc[0] == pytest.approx(2 * size if source in full else level * weight[source])
        assert mine["words"].sum() == pytest.approx(mine["target"].iloc[0], rel=0.05)
    assert report["copies"].max() <= 2
    again = mixing.mixed(frame(spark, rows)).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in again} == {r.doc: r.copies for r in report.itertuples() if r.copies}
    assert mixing.mix_report(frame(spark, [])).collect() == []


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
def test_pieces_round_trip_on_cheapest_paths(spark):
    with open(MODEL, "rb") as file:
        machine = PieceTransducer(file.read())
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdeéßж日𝛼 .\n") for _ in range(rng.randint(1, 90))) for _ in range(200)]
    texts = ["", " ", "   a  b ", "\x00", "the cat", "x" * 500, *words, None]
    for text in texts[:-1]:
        ids, counts = machine.encode([text])
        assert machine.decode(ids).decode() == text and counts[0] == len(ids)
        split = re.findall(b" *[^ ]+| +", machine.normalized(text))
        assert ids.tolist() == [i for w in split for i in machine.shortest_path(w)]
    # No way to write a short word is cheaper.
    known = {w: machine.cost[i] for i, w in enumerate(machine.written) if w and i > 258}

    def cheapest(word):
        return min((known[word[:n]] + cheapest(word[n:]) for n in range(1, len(word) + 1) if word[:n] in known), default=np.inf) if word else 0

    for word in [b" reading", b" because", b" tree"]:
        assert sum(machine.cost[i] for i in machine.shortest_path(word)) == pytest.approx(cheapest(word))
    got = encoded(frame(spark, [(i, t) for i, t in enumerate(texts)]), MODEL, decode=True).collect()
    assert all(r.exact for r in got[:-1]) and got[-1].pieces is None and got[-1].exact is None


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
def test_long_text_without_spaces_takes_little_time():
    with open(MODEL, "rb") as file:
        machine = PieceTransducer(file.read())
    text, start = "".join(random.Random(6).choices("日本語中文字x", k=1_000_000)), time.monotonic()
    ids, _ = machine.encode([text])
    assert time.monotonic() - start < 20 and machine.decode(ids).decode() == text


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    # Made-up words from the syllables of each language.
    parts = {"en": "the ing th wh ly ed and".split(), "de": "sch ein ung ich der tz ä".split(),
             "fr": "eau eux que é ou les è".split(), "es": "ción ñ que ado los ll ía".split()}
    rows = []
    for i in range(400):
        code = list(parts)[i % 4]
        rows.append((i, " ".join("".join(rng.choices(parts[code], k=rng.randint(1, 3))) for _ in range(30)), code if i % 11 else None))
    rows += [(400, None, "en"), (401, "12 !!", "en"), (402, "", None)]
    docs = frame(spark, rows)
    found = {r.doc: r for r in language.languages(docs, language.fit_languages(docs)).collect()}
    held = {r.doc_id for r in docs.where(language.held_out(docs["doc_id"])).collect()}
    right = [found[i].lang_pred == list(parts)[i % 4] for i in held if i < 400]
    assert len(right) > 80 and np.mean(right) > 0.97
    assert [found[i].lang_pred for i in (400, 401, 402)] == ["und"] * 3
    assert language.languages(frame(spark, []), None).collect() == []


def test_quality_draw_keeps_good_texts(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randint(2, 6)))
    rows, good = [], {}
    for i in range(400):
        good[i] = i % 5 > 0
        rows.append((i, " ".join(word() if good[i] else word().upper() + "!!" for _ in range(rng.randint(5, 60)))))
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(0, 400, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = {r.doc: r.kept for r in quality.quality_draw(frame(spark, rows), labels).collect()}
    assert found == good
    odd = quality.quality_draw(frame(spark, [(1, None), (2, "a"), (2, "a")]), labels.limit(0)).collect()
    assert [r.kept for r in odd] == [True] * 3


def test_kth_highest(spark):
    values = [random.Random(4).gauss(0, 1) for _ in range(500)] + [0.5] * 20
    scores = spark.createDataFrame([(v,) for v in values], "priority double")
    for k in (1, 150, 170, 520):
        assert quality.kth_highest(scores, k, bins=7) == sorted(values, reverse=True)[k - 1]
