"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model's pieces are compiled into a transducer: states are the prefixes of
pieces, arcs read one character, and an arc that completes a piece writes its id
at the piece's cost. Characters that no piece covers take an arc that writes
their UTF-8 bytes as byte pieces (or the unknown piece). The normaliser's rules
(white space marks, a leading mark, Unicode forms) are applied on the way in.
Composing the transducer with a text gives a lattice; its shortest path in the
tropical semiring, the cheapest way to write the text, is the encoding.

Where no piece crosses from a word into the next white space, the shortest path
of a text is that of its words one after the other, so a task solves a word
once, side by side with others, and remembers it.

For unigram models a piece costs its negative log probability. Models of merges
(BPE) give ranks instead; a rank's logarithm stands in for the cost, so the path
prefers few and common pieces but need not repeat the order of merges.
"""

from __future__ import annotations

import functools
import math
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.words import text_chunks

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
# Words of more bytes are solved one by one.
LONG = 64
# Words whose paths a task remembers before it starts anew.
MOST_WORDS = 500_000


def proto_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialized protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


class PieceTransducer:
    """A model file's pieces and normaliser.

    States are the prefixes of pieces, byte by byte; white space marks count as
    spaces. ``step`` holds the arcs (state and byte to state, 0 for none), and
    ``piece`` the id that is written when a state completes a piece, or -1.
    """

    def __init__(self, model: bytes):
        message = list(proto_fields(model))
        pieces = [dict(proto_fields(v)) for f, v in message if f == 1]
        trainer = dict(proto_fields(next((v for f, v in message if f == 2), b"")))
        rules = dict(proto_fields(next((v for f, v in message if f == 3), b"")))
        self.form = {b"identity": None, b"nfkc": "NFKC"}[rules.get(1, b"identity")]
        self.leading, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        ranked = trainer.get(3, UNIGRAM) == BPE
        self.cost = np.zeros(len(pieces))
        unknown, raw, self.written, readable = 0, {}, [], {}
        for i, piece in enumerate(pieces):
            text, kind = piece[1].decode().replace(MARK, " ").encode(), piece.get(3, NORMAL)
            if kind == UNKNOWN:
                unknown, text = i, trainer.get(44, " ⁇ ".encode())
            elif kind == BYTE:
                text = bytes([int(text[3:5], 16)])
                raw[text[0]] = i
            elif kind in (NORMAL, USER):
                readable[text] = i
                score = struct.unpack("<f", piece.get(2, bytes(4)))[0]
                self.cost[i] = 0 if kind == USER else math.log(2 + i) if ranked else -score
            self.written.append(b"" if kind in (CONTROL, UNUSED) else text)
        self.fallback = float(self.cost.max()) + 10
        self.raw = np.array([raw[b] for b in range(256)], np.int32) if len(raw) == 256 else None
        self.unknown = unknown
        # A word ends where white space begins, unless some piece reads across that place.
        crossing = any(b" " in text.lstrip(b" ") for text in readable)
        self.words = re.compile(b".+" if crossing else b" *[^ ]+| +", re.S)
        self.known: dict[bytes, bytes] = {}
        prefixes = {text[:n] for text in readable for n in range(1, len(text))}
        states = {text: i + 1 for i, text in enumerate([*prefixes, *(readable.keys() - prefixes)])}
        states[b""] = 0
        # Only states with arcs have a row; the others are the highest.
        self.step = np.zeros((len(prefixes) + 1, 256), np.int32)
        self.piece = np.full(len(states), -1, np.int32)
        for text, state in states.items():
            self.piece[state] = readable.get(text, -1)
            if text:
                self.step[states[text[:-1]], text[-1]] = state

    def normalized(self, text: str) -> bytes:
        if self.form:
            text = unicodedata.normalize(self.form, text)
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        text = text.replace(MARK, " ")
        return (" " + text if self.leading and text else text).encode(errors="replace")

    def shortest_path(self, word: bytes) -> list[int]:
        """Ids of the cheapest path that reads ``word``."""
        cost, back = [0.0] + [math.inf] * len(word), [(0, [0])] * (len(word) + 1)
        for i in range(len(word)):
            if word[i] & 0xC0 == 0x80:
                continue
            size = 1 + (word[i] >= 0xC0) + (word[i] >= 0xE0) + (word[i] >= 0xF0)
            state, j, covered = 0, i, False
            while j < len(word) and state < len(self.step) and (state := int(self.step[state, word[j]])):
                j += 1
                if (piece := int(self.piece[state])) >= 0:
                    covered |= j == i + size
                    if cost[i] + self.cost[piece] <= cost[j]:
                        cost[j], back[j] = cost[i] + self.cost[piece], (i, [piece])
            if not covered and cost[i] + self.fallback < cost[i + size]:
                ids = [self.unknown] if self.raw is None else self.raw[list(word[i:i + size])].tolist()
                cost[i + size], back[i + size] = cost[i] + self.fallback, (i, ids)
        path, j = [], len(word)
        while j:
            j, ids = back[j]
            path += reversed(ids)
        return path[::-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        found = [self.words.findall(self.normalized(t)) for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        # A small dictionary of these texts' words stays in the processor's cache.
        here = {w: self.known.get(w) for w in set().union(*found)}
        new = [w for w, ids in here.items() if ids is None]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            solved = dict(zip(part, self.shortest_paths(part), strict=True))
            here.update(solved)
            self.known.update(solved)
        ids = [b"".join(map(here.__getitem__, words)) for words in found]
        return np.frombuffer(b"".join(ids), np.int32), np.array([len(i) // 4 for i in ids], np.int64)

    def shortest_paths(self, words: list[bytes]) -> list[bytes]:
        """:meth:`shortest_path` of many words side by side, as 32-bit numbers.

        Arcs are taken in order of how far into their word they end, so each
        place's cost is final when an arc leaves it.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words], np.int32)
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        into = np.arange(len(data), dtype=np.int32) - starts[word]
        out = np.full(len(data), -1, np.int32)

        size = 1 + (data >= 0xC0).astype(np.int8) + (data >= 0xE0) + (data >= 0xF0)
        bare = ((data & 0xC0) != 0x80) & (sizes <= LONG)[word]
        at = np.flatnonzero(bare).astype(np.int32)
        state, length, arcs = np.zeros(len(at), np.int32), 0, []
        while len(at):
            state = self.step[state, data[at + length]]
            length += 1
            ids = self.piece[state]
            done = ids >= 0
            arcs.append((at[done], np.full(int(done.sum()), length, np.int16), ids[done]))
            bare[at[done & (size[at] == length)]] = False
            alive = (state > 0) & (state < len(self.step)) & (into[at] + length < sizes[word[at]])
            at, state = at[alive], state[alive]
        at = np.flatnonzero(bare).astype(np.int32)
        arcs.append((at, size[at].astype(np.int16), np.full(len(at), -1, np.int32)))
        source, length, ids = (np.concatenate(x) for x in zip(*arcs, strict=True))
        cost = np.where(ids >= 0, self.cost[ids], self.fallback)

        ends = ((into[source] + length) * 128 + length).astype(np.int16)
        order = np.argsort(ends, kind="stable")
        source, length, ids, cost, ends = source[order], length[order], ids[order], cost[order], ends[order]
        cuts = np.concatenate(([0], np.flatnonzero(ends[1:] != ends[:-1]) + 1, [len(ends)])) if len(ends) else ends
        best, back = np.full(len(data), np.inf), np.zeros(len(data), np.int64)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            s, c = source[a:b], cost[a:b]
            if into[s[0]]:
                c = c + best[s - 1]
            to = s + (length[a] - 1)
            better = np.flatnonzero(c < best[to])
            best[to[better]] = c[better]
            back[to[better]] = a + better
        at = (starts + sizes - 1)[sizes <= LONG]
        while len(at):
            arc = back[at]
            out[at] = ids[arc]
            spelled = arc[ids[arc] < 0]
            if len(spelled):
                if self.raw is None:
                    out[source[spelled] + length[spelled] - 1] = self.unknown
                else:
                    for k in range(4):
                        more = source[spelled][length[spelled] > k] + k
                        out[more] = self.raw[data[more]]
            at = source[arc[into[source[arc]] > 0]] - 1

        written = out >= 0
        counts = np.add.reduceat(written, starts, dtype=np.int64) * 4
        flat, ends = out[written].tobytes(), np.cumsum(counts)
        paths = [flat[a:b] for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
        for w in np.flatnonzero(sizes > LONG):
            paths[w] = np.array(self.shortest_path(words[w]), np.int32).tobytes()
        return paths

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the pieces, without the mark that encoding put in front."""
        if not hasattr(self, "table"):
            sizes = np.array([len(w) for w in self.written])
            self.table = np.frombuffer(b"".join(self.written), np.uint8), np.cumsum(sizes) - sizes, sizes
        flat, starts, sizes = self.table
        n = sizes[ids]
        ends = np.cumsum(n)
        text = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[ids] - ends + n, n)].tobytes()
        return text[1:] if self.leading and text[:1] == b" " else text


@functools.lru_cache(2)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, once per Python process."""
    return PieceTransducer(model)


def encoded(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """``doc, pieces, exact`` per row: the ids of the whole text.

    ``exact`` tells whether the ids decode to the very text; it is null unless
    ``decode`` is set. A null text has null in both; an empty one has no pieces.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for batch in batches:
            for first, last, _, _ in text_chunks(batch.column(1)):
                part = batch.slice(first, last - first)
                texts = part.column(1).to_pylist()
                ids, counts = machine.encode([t or "" for t in texts])
                ends = np.cumsum(np.concatenate(([0], counts)))
                exact = [None if t is None or not decode else machine.decode(ids[a:b]) == t.encode()
                         for t, a, b in zip(texts, ends[:-1], ends[1:], strict=True)]
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids), mask=part.column(1).is_null())
                yield pa.RecordBatch.from_arrays([part.column(0), pieces, pa.array(exact, pa.bool_())], names=["doc", "pieces", "exact"])

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, pieces array<int>, exact boolean")
