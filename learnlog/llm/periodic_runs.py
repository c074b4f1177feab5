"""Stretches of text that repeat a few words over and over, found and collapsed.

A *run* is a stretch of words with a smallest period ``q`` (words ``q`` apart are
the same) that no word next to it continues. Runs are read off the text's maximal
pairs: two places that share ``n`` words, but neither the word before nor the one
after. If such places are ``q`` apart, the ``n + q`` words from the first one on
are a stretch of period ``q`` that cannot be extended, so the pairs whose distance
is small for their length are the runs.

Pairs come from the tree of LCP intervals over the text's suffix array, built from
the leaves up: a node stands for words that several places share and holds those
places in text order, each in the class of the word before it. Where two children
meet, each place of the smaller one looks for near places of the other class. Near
places of one node lie at equal distances, and all but the first of them follow the
same word, so one look tells the class of all; equal classes are passed over.

Places whose next words occur nowhere else in their text are no part of any node
that matters and are left out early, which spares ordinary text nearly all work.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.words import U64, mix, shingle_hashes, text_chunks, word_hashes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many words each shares with the one before it.

    ``words`` are numbers from 0 on; the last one must occur only once.
    """
    n, width, rank = len(words), 1, words.astype(np.int64)
    ranks = [words.astype(np.int32)]
    while True:
        key = rank * (n + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key)
        key = key[order]
        new = np.zeros(n, np.int64)
        np.cumsum(key[1:] != key[:-1], out=new[1:])
        if new[-1] == n - 1:
            break
        rank = np.empty(n, np.int64)
        rank[order] = new
        ranks.append(rank.astype(np.int32))
        width *= 2
    a, b, shared = order[:-1], order[1:], np.zeros(n, np.int64)
    for level in reversed(range(len(ranks))):
        shared[1:] += (ranks[level][a + shared[1:]] == ranks[level][b + shared[1:]]).astype(np.int64) << level
    return order, shared


def near_pairs(places: list[int], shared: list[int], before: list[int], times: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs at a distance of at most ``1 / times`` of their shared words.

    Yields the first place, the distance and the number of shared words.
    ``places`` are suffixes in order, ``shared`` the words each shares with the
    one before it, and ``before`` the word before each place of the text.
    """
    nodes: list[tuple[list[int], int]] = []
    for place, depth in zip([*places, -1], [*shared, 0], strict=True):
        while len(nodes) > 1 and nodes[-1][1] >= max(depth, 1):
            few, n = nodes.pop()
            many, above = nodes.pop()
            if len(few) > len(many):
                few, many = many, few
            reach = n // times
            for i in few:
                j = bisect_left(many, i - reach)
                if j < len(many) and many[j] < i and before[many[j]] != before[i]:
                    yield many[j], i - many[j], n
                j = bisect_right(many, i)
                while j < len(many) and many[j] <= i + reach and before[many[j]] != before[i]:
                    yield i, many[j] - i, n
                    j += 1
            for i in few:
                insort(many, i)
            nodes.append((many, above))
        if not depth:
            nodes.clear()
        nodes.append(([place], depth))


def runs_of(words: np.ndarray, at: np.ndarray, least: int, times: int) -> dict[int, list[tuple[int, int, int]]]:
    """``start, length, period`` of the runs of each text that has any, in order of start and period.

    ``words`` are hashes of all texts' words, and ``at`` tells where each text begins.
    """
    # A run shares all its words but the first period with itself.
    fewest = max(1, least - least // times)
    own = words ^ np.repeat(mix(np.arange(1, len(at), dtype=U64)), np.diff(at))
    ahead = shingle_hashes(own, fewest)
    ordered = np.sort(ahead)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return {}
    texts = np.unique(np.searchsorted(at, np.flatnonzero(np.isin(ahead, again)), "right") - 1)
    # A mark that occurs once ends each text, so that no words are shared across texts.
    _, numbers = np.unique(np.concatenate([own[at[t]:at[t + 1]] for t in texts]), return_inverse=True)
    ends = np.cumsum([at[t + 1] - at[t] for t in texts])
    numbers = np.insert(numbers, ends, numbers.max() + 1 + np.arange(len(texts)))
    starts = np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])
    order, shared = suffix_array(numbers)
    shared[shared < fewest] = 0
    inner = (shared > 0) | (np.append(shared[1:], 0) > 0)
    before = np.concatenate([[-1], numbers[:-1]]).tolist()
    shortest: dict[tuple[int, int], int] = {}
    for start, period, n in near_pairs(order[inner].tolist(), shared[inner].tolist(), before, times - 1):
        if n + period >= least:
            key = start, n + period
            shortest[key] = min(period, shortest.get(key, period))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for (start, length), period in sorted(shortest.items(), key=lambda run: (run[0][0], run[1])):
        i = int(np.searchsorted(starts, start, "right")) - 1
        found.setdefault(int(texts[i]), []).append((start - int(starts[i]), length, period))
    return found


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """``doc, runs, text`` for every row: its runs and its text without their repetitions.

    ``runs`` is an array of ``start, length, period`` in words, by start and
    then period, of all runs of at least ``least`` words and ``times`` periods
    (three or more). ``text`` keeps the first period of each run; words are joined
    by single spaces. Words are what stands between ASCII white space, and are compared
    as they are written. A null or blank text has no runs and an empty text.
    Every row is treated by itself, so repeated rows and ids, or null ids,
    give a row each.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods are not told apart")

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_chunks(batch.column(1)):
                found = runs_of(*word_hashes(data, bounds, lower=False), least, times)
                raw, cuts, texts = data.tobytes(), bounds.tolist(), []
                for i in range(last - first):
                    words = raw[cuts[i]:cuts[i + 1]].split()
                    if i in found:
                        kept = np.ones(len(words), bool)
                        for start, length, period in found[i]:
                            kept[start + period:start + length] = False
                        words = [words[j] for j in np.flatnonzero(kept)]
                    texts.append(b" ".join(words))
                runs = np.array([run for i in sorted(found) for run in found[i]], np.int64).reshape(-1, 3)
                ends = np.cumsum([0] + [len(found.get(i, ())) for i in range(last - first)])
                runs = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(texts, pa.string())],
                    names=["doc", "runs", "text"])

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(per_task, f"doc {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
