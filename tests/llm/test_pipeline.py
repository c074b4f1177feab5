"""Stages of the corpus pipeline on odd rows made up here."""

import random

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, _doc string, component int, size int, address string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 1, "x", "y", 0, 0, "z") for i, t, s in rows], SCHEMA)


def kept(df):
    assert df.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    return sorted(((r.doc_id or 0), r.text or "") for r in df.collect())


def test_quality_keeps_good_documents(spark, scratch):
    rng = random.Random(4)
    good = [(i, " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(40)), "a") for i in range(1, 60)]
    bad = [(i, " ".join("".join(rng.choices("XYZ!?#", k=5)) for _ in range(40)), "a") for i in range(60, 90)]
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(1, 90, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = kept(P.keep_good(spark, frame(spark, [*good, *bad, (None, "no id", "a")]), scratch))
    assert {i for i, _ in got} == {0, *range(1, 60)}
    assert kept(P.keep_good(spark, frame(spark, []), scratch)) == []


def test_exact_copies_leave_one_row(spark, scratch):
    rows = [(1, "a b", "a"), (2, "ab", "a"), (3, "other", "a"), (3, "other", "a"), (4, "one", "a"), (4, "two", None), (5, None, "a"), (6, " ", "a"), (None, "ab", "a")]
    assert kept(P.drop_exact_copies(spark, frame(spark, rows), scratch)) == [(0, "ab"), (1, "a b"), (3, "other"), (4, "one"), (4, "two"), (6, " ")]
    assert kept(P.drop_exact_copies(spark, frame(spark, []), scratch)) == []


def test_near_copies_leave_one_row(spark, scratch):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words), "a"), (2, " ".join([*words, "more"]), "a"), (3, "a short text", "a"), (4, None, "a"), (None, " ".join(words), "a")]
    got = kept(P.drop_near_copies(spark, frame(spark, rows), scratch))
    assert [i for i, _ in got] == [0, 1, 3, 4]


def test_mix_repeats_rows_at_most_twice(spark, scratch):
    rows = [(i, "word " * 20, "ab"[i % 2]) for i in range(1, 101)] + [(None, None, None)]
    got = [i for i, _ in kept(P.mix_sources(spark, frame(spark, rows), scratch))]
    assert 140 <= len(got) <= 160 and max(got.count(i) for i in range(1, 101)) == 2
