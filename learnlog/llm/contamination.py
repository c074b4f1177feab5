"""Benchmark passages in documents, found by a prefix-filtered join on word shingles.

A document is contaminated where it holds ``window`` consecutive words of a
benchmark item (a shorter item counts as a whole). Seen as a set of short
shingles, a window can only occur where all of its shingles do, so joining on one
of them is enough; that is the window's prefix, and the rarest shingle gives the
fewest places to look at:

1. *Rarity.* All documents are read once to count the items' shingles. Windows
   with a shingle that no document has are settled by that.
2. *Prefix join.* A second reading lists the places of the remaining windows'
   rarest shingles, with the words around them. They are joined with the windows
   on the shingle, and a pair is dropped unless the text has enough words before
   and after the shingle for the whole window.
3. *Verification.* The words at that place are compared with the window's own.

Both readings pass over other shingles with a bitmap of bounded size. It lets
some of them through if the benchmark is very large, and the joins drop those,
so nothing but time depends on the benchmark's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.tables import stored
from learnlog.llm.words import LOWER, PUNCTUATION, U64, hashes_of, mix, shingle_hashes, text_chunks, word_spans

SHINGLE = 3
# Smallest and largest size of the bitmap, as powers of two: 8 KB and 16 MB.
BITS = 16, 27


class Words:
    """The words of a chunk of texts: letters and digits in a row, with A-Z as a-z."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.starts, self.ends, self.at = word_spans(data, bounds, PUNCTUATION)
        self.hashes = hashes_of(data, self.starts, self.ends)
        self.raw = LOWER[data].tobytes()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all shingles of ``width`` words and where they begin."""
        found = mix(shingle_hashes(self.hashes, width))
        text_ends = np.repeat(self.at[1:], np.diff(self.at))[:len(found)]
        places = np.flatnonzero(np.arange(width, len(found) + width) <= text_ends)
        return found[places], places

    def between(self, first: int, last: int) -> list[bytes]:
        return [self.raw[a:b] for a, b in zip(self.starts[first:last].tolist(), self.ends[first:last].tolist(), strict=True)]


class Sieve:
    """A bitmap that lets all hashes of a table's column through, and few others."""

    def __init__(self, hashes: DataFrame, column: str):
        n = hashes.count()
        self.power = min(BITS[1], max(BITS[0], math.ceil(math.log2(64 * max(1, n)))))
        low = F.col(column).bitwiseAND(F.lit((1 << self.power) - 1))
        high = F.call_function("shiftrightunsigned", F.col(column), F.lit(64 - self.power))
        slots = hashes.select(F.explode(F.array(low, high)).alias("slot"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(F.lit(63)).cast("int"))
        words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(1 << (self.power - 6), U64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(U64)

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        """The places of hashes that may be in the column."""
        places = np.arange(len(hashes))
        for slots in (hashes & U64((1 << self.power) - 1), hashes >> U64(64 - self.power)):
            slots = slots[places]
            places = places[(self.bits[slots >> U64(6)] >> (slots & U64(63))) & U64(1) > 0]
        return places


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item, words, shingles`` for every window of every item; texts are in ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, _, data, bounds in text_chunks(batch.column(1)):
                found, rows = Words(data, bounds), []
                tokens = {width: mix(shingle_hashes(found.hashes, width)).view(np.int64) for width in range(1, SHINGLE + 1)}
                for i, (a, b) in enumerate(zip(found.at[:-1].tolist(), found.at[1:].tolist(), strict=True)):
                    size, words = min(window, b - a), found.between(a, b)
                    width = min(SHINGLE, size)
                    for k in range(b - a - size + 1 if size else 0):
                        rows.append((names[first + i], words[k:k + size], tokens[width][a + k:a + k + size - width + 1]))
                columns = zip(*rows, strict=True) if rows else [()] * 3
                kinds = pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["item", "words", "shingles"])

    return items.mapInArrow(cut, "item string, words array<string>, shingles array<long>")


def shingle_counts(docs: DataFrame, sieve: Sieve, widths: list[int]) -> DataFrame:
    """``shingle, n``: how often the documents have each shingle that the sieve lets through."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_chunks(batch.column(0)):
                words = Words(data, bounds)
                tokens = [words.shingles(width)[0] for width in widths]
                known, n = np.unique(np.concatenate([t[sieve.passed(t)] for t in tokens]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(n.astype(np.int64))], names=["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def shingle_places(docs: DataFrame, sieve: Sieve, widths: list[int], window: int) -> DataFrame:
    """``doc, code, n_words, places`` per row of ``docs (doc, code, text)``.

    ``places`` has each shingle that the sieve lets through, the number ``at`` of
    its first word, and the ``words`` around it, of which ``lead`` stand before it.
    """
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("lead", pa.int32()), ("words", pa.list_(pa.string()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_chunks(batch.column(2)):
                words, tokens, begins = Words(data, bounds), [], []
                for width in widths:
                    found, places = words.shingles(width)
                    known = sieve.passed(found)
                    tokens.append(found[known])
                    begins.append(places[known])
                token, begin = np.concatenate(tokens), np.concatenate(begins)
                order = np.argsort(begin, kind="stable")
                token, begin = token[order], begin[order]
                text = np.searchsorted(words.at, begin, "right") - 1
                start, end = np.maximum(words.at[text], begin - window + 1), np.minimum(words.at[text + 1], begin + window)
                around = [words.between(a, b) for a, b in zip(start.tolist(), end.tolist(), strict=True)]
                fields = [pa.array(token.view(np.int64)), pa.array(begin - words.at[text]), pa.array((begin - start).astype(np.int32)), pa.array(around, pa.list_(pa.string()))]
                cuts = pa.array(np.searchsorted(begin, words.at).astype(np.int32))
                places = pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, fields=list(place)))
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(first, last - first) for k in (0, 1)), pa.array(np.diff(words.at).astype(np.int64)), places],
                                                 names=["doc", "code", "n_words", "places"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "code", "text").mapInArrow(
        find, f"doc {kind}, code long, n_words long, places array<struct<shingle: long, at: long, lead: int, words: array<string>>>")


def covered(matches: DataFrame) -> Column:
    """Words of ``matches (doc, code, start, size)`` that no earlier match of the document covers."""
    earlier = Window.partitionBy("doc", "code").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    return F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = 10) -> DataFrame:
    """``doc, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the words inside any window of an item, and ``items`` has the
    ids of those items as text, in order. Null texts have no words, and items
    without words occur nowhere. Items without an id still hit words but are not
    listed. Repeated rows, and different texts under one id or none, are judged
    each by their own text.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.xxhash64(F.col(text_col).cast("string")).alias("code"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    windows = stored(item_windows(items, window), "item-windows")
    # At most SHINGLE different widths; items of fewer words have shorter shingles.
    widths = [r.width for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("width")).distinct().collect()] or [SHINGLE]
    distinct = windows.select("words", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    counts = shingle_counts(docs, Sieve(distinct.select("shingle").distinct(), "shingle"), widths)
    ranked = distinct.join(counts, "shingle", "left").groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
    prefixes = stored(ranked.where("rarest.n > 0").select("words", "rarest.shingle", "rarest.offset"), "item-prefixes")

    rows = stored(shingle_places(docs, Sieve(prefixes.select("shingle").distinct(), "shingle"), widths, window), "shingle-places")
    places = rows.select("doc", "code", F.explode("places").alias("place")).select("doc", "code", "place.*").withColumnRenamed("words", "around")
    begin, size = F.col("lead") - F.col("offset"), F.size("words")
    fits = (begin >= 0) & (begin + size <= F.size("around"))
    same = F.when(fits, F.slice("around", begin + 1, size) == F.col("words"))
    matches = stored(places.join(prefixes, "shingle").where(same).select("doc", "code", (F.col("at") - F.col("offset")).alias("start"), "words").distinct(), "item-matches")

    spans = matches.select("doc", "code", "start", F.size("words").alias("size")).distinct()
    hits = spans.withColumn("new", covered(spans)).groupBy("doc", "code").agg(F.sum("new").alias("n_hit"))
    named = matches.select("doc", "code", "words").distinct().join(windows.where("item is not null").select("words", "item").distinct(), "words")
    named = named.groupBy("doc", "code").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = hits.join(named, hits["doc"].eqNullSafe(named["doc"]) & (hits["code"] == named["code"]), "left").select(hits["doc"], hits["code"], "n_hit", "items")
    found = found.withColumnsRenamed({"doc": "hit_doc", "code": "hit_code"})
    return rows.join(found, rows["doc"].eqNullSafe(F.col("hit_doc")) & (rows["code"] == F.col("hit_code")), "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
