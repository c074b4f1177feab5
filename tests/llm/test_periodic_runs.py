"""Periodic runs against a comparison of all words, on texts made up here."""

import random
from hashlib import sha256

import pytest

from learnlog.llm import jobs
from learnlog.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id string, text string, runs int, doc string"


def runs_by_definition(words, least=6, times=4):
    """Every stretch whose words are the same one period apart, with its smallest period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a a " * 6, "A a " * 6, "ha " * 3000, "x" * 50_000, "a b " * 4 + "a", "b " + "a b c " * 5]
    for _ in range(400):
        words = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = words[at:at + rng.randint(1, 6)] * rng.randint(2, 9)
        texts.append(rng.choice([" ", "\t", "\r\n "]).join(words))
    return texts


def test_same_runs_as_by_definition(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(str(i), t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {int(r.doc): r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        want = runs_by_definition(words)
        assert [(r.start, r.period, r.length) for r in got[i].runs] == want, text
        assert got[i].text == collapsed(words, want)


def test_other_limits(spark):
    texts = [t or "" for t in made_up_texts()[20:120]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for least, times in ((3, 3), (12, 5)):
        for r in periodic_runs(docs, least=least, times=times).collect():
            assert [(x.start, x.period, x.length) for x in r.runs] == runs_by_definition(texts[r.doc].split(), least, times)
    with pytest.raises(ValueError):
        periodic_runs(docs, times=2)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "b " * 7), (None, "b " * 7), (1, None)], "doc_id long, text string")
    assert sorted((r.doc or 0, len(r.runs), r.text) for r in periodic_runs(docs).collect()) == [(0, 1, "b"), (0, 1, "b"), (1, 0, "")]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_report_names_the_run_of_most_periods(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5 + "a c " + "d " * 6 + "e f g " * 4), (2, "plain words"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in jobs.run_report(docs).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (3, 13, 6, 1, 6000)
    assert (got[2].n_runs, got[2].start, got[2].length, got[2].period, got[2].exponent_milli) == (0, None, None, None, None)
    sha = lambda text: sha256(text.encode()).hexdigest()
    assert got[1].runs_sha256 == sha("1,11,2\n13,6,1\n19,12,3\n") and got[1].collapsed_sha256 == sha("x a b c d e f g")
    assert got[2].runs_sha256 == got[3].runs_sha256 == got[3].collapsed_sha256 == sha("")
