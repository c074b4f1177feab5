"""Language identification in two steps: the family first, then the language within it.

A text is described by the shares of its letter pairs and triples. Linear support
vector machines, one for each pair of families, vote for the family; within a
family of several languages, one for each pair of languages votes for the
language. All are trained on a bounded number of labelled texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.llm import words as W
from learnlog.llm.tables import stored

SIZE = 4096
MOST_PER_LANGUAGE = 500
UNKNOWN = "und"
# ISO 639-1 codes by family; any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Letters are lower-cased; all other signs below 128 become spaces.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)


def letter_profile(column: pa.Array) -> Iterator[np.ndarray]:
    """Square roots of the shares of hashed letter pairs and triples, one row per text."""
    for _, _, data, bounds in W.text_chunks(column):
        a = _LETTER[data]
        # The second bytes of capital Latin letters with accents become those of small ones.
        accent = np.zeros(len(a), bool)
        accent[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        a = a.astype(np.uint32) + np.uint32(32) * accent.astype(np.uint32)
        two = a[:-1] * np.uint32(0x9E3779B1) + a[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(3) + a[2:] * np.uint32(0xC2B2AE3D)
        two, three = two >> np.uint32(20), three >> np.uint32(20)
        silent = (a[:-1] == 32) & (a[1:] == 32)
        rows = np.zeros((len(bounds) - 1, SIZE), np.float32)
        for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if hi - lo > 1:
                n = np.bincount(two[lo:hi - 1][~silent[lo:hi - 1]], minlength=SIZE)
                n += np.bincount(three[lo:max(lo, hi - 2)][~silent[lo:max(lo, hi - 2)]], minlength=SIZE)
                rows[i] = np.sqrt(n / max(1, n.sum()))
        yield rows


def train_svm(x: np.ndarray, y: np.ndarray, rounds: int = 300, strength: float = 1e-3) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine for ``y`` in -1 and 1.

    Subgradient descent on the hinge loss with both classes weighing the same.
    """
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, rounds + 1):
        wrong = y * (x @ w.astype(x.dtype)) < 1
        w -= (strength * w - (share * y * wrong).astype(x.dtype) @ x) / (strength * (t + 10))
        mean += (w - mean) * 2 / (t + 1)
    return mean


class LanguageModel:
    """Machines for all pairs of families, and for all pairs of languages inside each."""

    def __init__(self, profiles: np.ndarray, languages: list[str]):
        names = np.array(languages)
        families = np.array([FAMILY.get(code, code) for code in languages])
        self.families = self._pairs(profiles, families)
        self.members = {f: self._pairs(profiles[families == f], names[families == f]) for f in sorted(set(families))}

    @staticmethod
    def _pairs(x: np.ndarray, names: np.ndarray) -> tuple[list[str], list[tuple[int, int]], np.ndarray]:
        known = sorted(set(names))
        pairs = list(combinations(range(len(known)), 2))
        machines = []
        for a, b in pairs:
            some = (names == known[a]) | (names == known[b])
            machines.append(train_svm(x[some], np.where(names[some] == known[a], 1.0, -1.0)))
        return known, pairs, np.array(machines).reshape(len(pairs), x.shape[1] + 1)

    @staticmethod
    def _vote(x: np.ndarray, group: tuple) -> tuple[np.ndarray, np.ndarray]:
        """The winner of each row and its mean certainty over its duels, from 0 to 1."""
        known, pairs, machines = group
        won = np.zeros((len(x), len(known)))
        if len(known) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        for (a, b), w in zip(pairs, machines, strict=True):
            sure = 1 / (1 + np.exp(-np.clip(3 * (x @ w[:-1] + w[-1]), -30, 30)))
            won[:, a] += sure
            won[:, b] += 1 - sure
        best = won.argmax(1)
        return best, won[np.arange(len(x)), best] / (len(known) - 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self._vote(x, self.families)
        names = np.empty(len(x), object)
        for i, name in enumerate(self.families[0]):
            mine = np.flatnonzero(family == i)
            language, more = self._vote(x[mine], self.members[name])
            names[mine] = np.array(self.members[name][0], object)[language]
            sure[mine] *= more
        return names, sure


def held_out(doc: Column) -> Column:
    """A third of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc.cast("string")) % 3 == 1, F.lit(False))


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on about :data:`MOST_PER_LANGUAGE` texts per language, or all where there are fewer.

    A hash of the id picks them at a rate that the language's number of texts
    gives. Held-out documents and those without language, text or letters are
    not used.
    """
    usable = docs.where(~held_out(F.col(id_col)) & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    usable = usable.select(F.col(id_col).alias("doc"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rates = stored(usable.groupBy(F.col("lang").alias("_lang")).agg((MOST_PER_LANGUAGE / F.count(F.lit(1))).alias("rate")), "language-rates")
    chance = F.pmod(F.xxhash64("doc", F.lit(5)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    texts = usable.join(rates, (F.col("lang") == F.col("_lang")) & (chance < F.col("rate"))).select("lang", "text")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for x in letter_profile(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(x)), pa.array([r.tobytes() for r in x])], names=["lang", "profile"])
                row += len(x)

    rows = texts.mapInArrow(profile, "lang string, profile binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.profile)))
    return LanguageModel(np.stack([np.frombuffer(r.profile, np.float32) for r in rows]), [r.lang for r in rows])


def languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, lang_pred, score`` per row, from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0; so are all
    texts if there was nothing to learn from.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [np.zeros(0, object)], [np.zeros(0)]
            for x in letter_profile(batch.column(1)):
                name, score = (np.full(len(x), UNKNOWN, object), np.zeros(len(x))) if model is None else model.predict(x)
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores)),
                                              batch.column(2)], names=["doc", "lang_pred", "score", "readable"])

    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), readable).mapInArrow(
        predict, "doc long, lang_pred string, score double, readable boolean")
    return found.select("doc", F.when(F.col("readable"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"))
