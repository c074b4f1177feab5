"""Near-duplicate texts: an exact Jaccard join on word shingles with signature trees.

A text's set holds its distinct shingles of ``width`` words (as 64-bit hashes);
two texts link when their sets' Jaccard similarity reaches ``percent``. The join
runs in three steps, none of which lists all pairs of a group:

1. *Candidates.* Every text keeps a sketch, the smallest hashes of its set.
   Similar texts share most of their sketch, so they share one of the sketch's
   rarest entries; each entry ties its texts to one of them, and the connected
   components of these ties are the candidate groups. Passages that many texts
   quote are common entries, come last and tie only texts made mostly of them.
   In a very large corpus even ordinary phrases recur and chain unrelated texts
   into large groups. These are split again: among the texts that share an entry
   only those with similar sketches stay tied.
2. *Signature trees.* Inside a group, texts are leaves of a tree whose nodes
   hold the OR of their texts' token bitmaps and the range of their set sizes.
   Two trees are walked together; a pair of nodes is dropped when even the
   largest overlap that bitmaps and sizes allow is too small, or when its texts
   are linked already. What is left is compared in full.
3. *Links* found there are joined into classes, named by the smallest id.

Texts with equal sets are represented by one of them throughout. A link can be
missed only if a sketch is unrepresentative; with 64 entries that has a chance
below 1e-9 for a pair at a similarity of 0.8 (texts of up to 64 shingles are
covered entirely).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm import words as W
from learnlog.llm.components import components
from learnlog.llm.tables import stored

SKETCH = 64
BLOCK = 4096
LEAF = 8
# Bits of the map that tells candidates' texts from others; 64 of them are a row, so it can always be broadcast.
MAP_BITS = 1 << 25


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; words are compared with A-Z lower-cased.

    A text of fewer than ``width`` words has its whole word sequence as its
    only shingle, a text without words none.
    """
    for _, _, data, bounds in W.text_chunks(column):
        words, at = W.word_hashes(data, bounds)
        full = np.zeros(max(0, len(words) - width + 1), W.U64)
        for k in range(width):
            full = W.mix(full * W.U64(31) + words[k:k + len(full)])
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= width:
                yield np.unique(full[a:b - width + 1])
            elif b > a:
                short = np.full(1, b - a, W.U64)
                for w in words[a:b]:
                    short = W.mix(short * W.U64(31) + w)
                yield short
            else:
                yield words[:0]


def least_overlap(size: int, percent: int, miss: float = 1e-9) -> int:
    """Sketch entries that a set of ``size`` shingles shares with any similar set,
    but for a chance of ``miss``."""
    p, total, k = percent / 100, 0.0, 0
    while True:
        total += math.comb(SKETCH, k) * p ** k * (1 - p) ** (SKETCH - k)
        if total > miss:
            break
        k += 1
    return max(1, min(k, -(-percent * min(size, SKETCH) // 100)))


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``doc, n_shingles, mark_a, mark_b, sketch`` per row; equal sets have equal marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, flat, ends = [], [], [], [0]
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                marks.append((int(s.sum()), int(W.mix(s).sum())) if len(s) else (0, 0))
                flat.append(s[:SKETCH])
                ends.append(ends[-1] + len(flat[-1]))
            mark = np.array(marks, W.U64).reshape(-1, 2).view(np.int64)
            tokens = np.concatenate(flat) if flat else np.zeros(0, W.U64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(mark[:, 0]), pa.array(mark[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.view(np.int64)))],
                names=["doc", "n_shingles", "mark_a", "mark_b", "sketch"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc long, n_shingles long, mark_a long, mark_b long, sketch array<long>")


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)``: texts that may be similar share a component.

    ``sets`` has one row ``(doc, n_shingles, sketch)`` per distinct set. Both of
    a similar pair's sketches hold enough common entries that, in any common
    order, the first ``size - least + 1`` entries of one meet those of the
    other. The order puts rare entries first.
    """
    entries = stored(sets.select("doc", F.least("n_shingles", F.lit(SKETCH)).alias("size"), F.explode("sketch").alias("token")),
                     "sketch-entries")
    shared = stored(entries.groupBy("token").agg(F.count(F.lit(1)).alias("texts"), F.min("doc").alias("first"))
                    .where("texts > 1"), "shared-entries")
    # Entries of one text alone come first in the order and tie nothing: they only use up places.
    common = (entries.join(shared, "token").groupBy("doc", "size")
              .agg(F.array_sort(F.collect_list(F.struct("texts", "token", "first"))).alias("common")))
    least = F.array(*[F.lit(least_overlap(n, percent)) for n in range(1, SKETCH + 1)])
    places = F.size("common") - F.element_at(least, F.col("size").cast("int")) + 1
    ties = stored(common.select("doc", F.explode(F.slice("common", F.lit(1), F.greatest(F.lit(0), places).cast("int"))).alias("e"))
                  .select("doc", "e.token", "e.first"), "ties")
    groups = components(ties.select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct())
    return split_large(groups, ties, sets, percent)


def split_large(groups: DataFrame, ties: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``groups``, those of more than :data:`BLOCK` texts split into texts that similar sketches connect.

    Texts are compared with those that share one of their tying entries, so the
    work grows with the texts and not with the size of their group. Similar
    texts share such an entry and :func:`least_overlap` of their sketches, so
    they stay together.
    """
    large = groups.groupBy("component").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > BLOCK).select("component")
    if large.isEmpty():
        return groups
    inside = stored(groups.join(large, "component", "left_semi").select(F.col("node").alias("_doc")), "large-groups")
    met = ties.join(inside, F.col("doc") == F.col("_doc"), "left_semi").select(F.col("token").alias("group"), F.col("doc").alias("_doc"))
    sketch = sets.select(F.col("doc").alias("_doc"), F.col("sketch").alias("_data")).join(inside, "_doc", "left_semi")
    common = least_overlap(SKETCH, percent)
    links = links_in_groups(in_blocks(met), sketch, lambda data: [np.asarray(s).view(W.U64) for s in data],
                            100 * common // (2 * SKETCH - common))
    return groups.join(large, "component", "left_anti").select("node", "component").unionByName(components(links))


class SignatureTree:
    """Texts in a given order as leaves; each level ORs ``LEAF`` bitmaps of the one below."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, bits: int):
        marks = np.zeros((len(sets), bits // 64), W.U64)
        for i, s in enumerate(sets):
            b = (s & W.U64(bits - 1)).astype(np.int64)
            np.bitwise_or.at(marks[i], b >> 6, W.U64(1) << (b & 63).astype(W.U64))
        size = np.array([len(s) for s in sets])
        # Shingles that fell on a bit already set: the overlap may be so much larger than the bits say.
        spare = size - np.bitwise_count(marks).sum(1)
        self.levels = [(marks, size, size, spare, labels, labels)]
        while len(self.levels[-1][0]) > 1:
            below = self.levels[-1]
            at = np.arange(0, len(below[0]), LEAF)
            self.levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in zip(
                (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum), below, strict=True)))


def possible_pairs(x: SignatureTree, y: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves that the node tests leave over, in batches.

    Nodes are skipped when all their texts carry one label (they are linked
    already), when no sizes in their ranges are close enough, or when the
    common bits of the two bitmaps allow too small an overlap.
    """
    top = max(len(x.levels), len(y.levels)) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        a, b = x.levels[min(level, len(x.levels) - 1)], y.levels[min(level, len(y.levels) - 1)]
        low, high = np.maximum(a[1][i], b[1][j]), np.minimum(a[2][i], b[2][j])
        keep = ~((a[4][i] == a[5][i]) & (b[4][j] == b[5][j]) & (a[4][i] == b[4][j]))
        keep &= 100 * high >= percent * low
        i, j, low = i[keep], j[keep], (a[1][i] + b[1][j])[keep]
        bits = np.bitwise_count(a[0][i] & b[0][j]).sum(1, dtype=np.int64) + np.minimum(a[3][i], b[3][j])
        keep = bits * (100 + percent) >= percent * low
        i, j = i[keep], j[keep]
        if not len(i):
            continue
        if level == 0:
            yield i, j
            continue
        for part in range(0, len(i), 1024):
            p, q = i[part:part + 1024], j[part:part + 1024]
            na, nb = (len(t.levels[min(level - 1, len(t.levels) - 1)][0]) for t in (x, y))
            step_a, step_b = (LEAF if level < len(t.levels) else 1 for t in (x, y))
            p = (p[:, None] * step_a + np.arange(step_a)).repeat(step_b, 1).ravel()
            q = np.tile(q[:, None] * step_b + np.arange(step_b), (1, step_a)).ravel()
            ok = (p < na) & (q < nb)
            if x is y:
                ok &= p <= q
            stack.append((level - 1, p[ok], q[ok]))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_to(pivot: np.ndarray, flat: np.ndarray, ends: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Which of many sets, laid end to end, are similar to ``pivot``."""
    at = np.minimum(np.searchsorted(pivot, flat), len(pivot) - 1)
    hits = np.concatenate(([0], np.cumsum(pivot[at] == flat)))
    common = hits[ends] - hits[ends - size]
    return 100 * common >= percent * (len(pivot) + size - common)


def join_texts(ids: np.ndarray, sets: list[np.ndarray], split: int, percent: int) -> np.ndarray:
    """Links that connect all similar texts of a group (or of its two blocks), as rows ``(a, b)``.

    A few texts are first compared with all others, which links the bulk of a
    group of near copies; the trees then find every link between texts that
    are not connected yet. With ``split`` > 0 the texts from that place on are
    a second block.
    """
    n = len(sets)
    parent = np.arange(n)
    links: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def link(i: int, j: int) -> None:
        a, b = root(i), root(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((i, j))

    size = np.array([len(s) for s in sets])
    flat, ends = np.concatenate(sets), np.cumsum(size)
    alone = np.ones(n, bool)
    for _ in range(min(n, LEAF)):
        rest = np.flatnonzero(alone)
        if not len(rest):
            break
        pivot = int(rest[0])
        found = np.flatnonzero(linked_to(sets[pivot], flat, ends, size, percent))
        for j in found:
            link(pivot, int(j))
        alone[found] = False
        alone[pivot] = False
    labels = np.array([root(i) for i in range(n)])
    if (labels != labels[0]).any():
        bits = 1 << (min(max(4 * int(size.max()), 1024), 32768) - 1).bit_length()
        order = np.lexsort((np.array([s[0] for s in sets]), labels))
        parts = [order[order < split], order[order >= split]] if split else [order]
        trees = [SignatureTree([sets[i] for i in p], labels[p], bits) for p in parts]
        for i, j in possible_pairs(trees[0], trees[-1], percent):
            for p, q in zip(parts[0][i], parts[-1][j], strict=True):
                if root(p) != root(q) and similar(sets[p], sets[q], percent):
                    link(int(p), int(q))
    return ids[np.array(links, np.int64).reshape(-1, 2)]


def possibly_in(rows: DataFrame, ids: DataFrame, col: str) -> DataFrame:
    """``rows`` without most of those whose id is not in ``ids``, and without a shuffle.

    Ids are marked in a bitmap of fixed size. More than some tens of millions
    of ids fill it; then fewer rows are spared, but none is ever lost.
    """
    place = F.pmod(F.xxhash64(col), F.lit(MAP_BITS))
    word, bit = F.floor(place / 64).alias("_word"), (place % 64).cast("int")
    marks = (ids.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return (rows.withColumn("_word", word).join(F.broadcast(marks), "_word")
            .where(F.getbit("_bits", bit) == 1).drop("_word", "_bits"))


def in_blocks(members: DataFrame) -> DataFrame:
    """``members (group, _doc)`` of groups with two texts or more, each text with a block of its group.

    Groups beyond :data:`BLOCK` texts have several blocks.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("texts"))
    blocks = F.ceil(F.col("texts") / BLOCK)
    return stored(members.join(sizes, "group").where("texts > 1")
                  .select("_doc", "group", blocks.alias("blocks"), F.pmod(F.xxhash64("_doc"), blocks).alias("block")), "candidates")


def links_in_groups(members: DataFrame, data: DataFrame, read_sets: Callable[[pd.Series], Iterable[np.ndarray]],
                    percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar texts of each group.

    ``data`` holds ``(_doc, _data)``, from which ``read_sets`` makes the texts'
    sets. Each pair of a group's blocks is a task of its own.
    """
    rows = (data.join(members, "_doc")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "_doc", "_data"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("_doc").sort_values(["block", "_doc"])
        second = int((group["block"] == group["low"]).sum()) % len(group)
        return pd.DataFrame(join_texts(group["_doc"].to_numpy(), list(read_sets(group["_data"])), second, percent), columns=["a", "b"])

    return rows.groupBy("group", "low", "high").applyInPandas(run, "a long, b long")


def verified_links(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` inside candidate groups, from the whole texts."""
    members = in_blocks(groups.select(F.col("component").alias("group"), F.col("node").alias("_doc")))
    texts = docs.select(F.col(id_col).cast("long").alias("_doc"), F.col(text_col).cast("string").alias("_data"))
    return links_in_groups(members, possibly_in(texts, members, "_doc"),
                           lambda data: shingle_sets(pa.array(data, pa.large_string()), width), percent)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """``doc, n_shingles, component`` for every row with an id: ``component`` is the
    smallest id that links reach.

    Null and empty texts have no shingles and link with nothing. Of rows that
    share an id the result has one each, all in one class when their texts
    differ in nothing but white space and letter case.
    """
    every = stored(sketches(docs, id_col, text_col, width), "sketches")
    narrow = every.select("doc", "n_shingles", "mark_a", "mark_b")
    marks = ["n_shingles", "mark_a", "mark_b"]
    same = stored(narrow.where("n_shingles > 0").groupBy(*marks).agg(F.min("doc").alias("chosen")), "distinct-sets")
    picked = every.join(same, marks).where("doc = chosen").select("doc", "n_shingles", "sketch").dropDuplicates(["doc"])
    groups = candidate_groups(picked, percent)
    classes = components(verified_links(docs, groups, id_col, text_col, width, percent))
    named = same.join(classes.withColumnRenamed("node", "chosen"), "chosen", "left")
    named = stored(named.select(*marks, F.coalesce("component", "chosen").alias("component")), "text-classes")
    return narrow.join(named, marks, "left").select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"))
