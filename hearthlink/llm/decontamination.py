"""Benchmark passages in documents, found by pigeonhole matching with word edits.

An item of m words may differ in k of them (inserted, dropped or replaced).  Cut into k + 1 pieces, at least
one piece then occurs unchanged, so only exact piece hits are examined, with Myers' bit-parallel distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store
from hearthlink.llm.words import chunks, runs, split_words

_LOW = np.uint64((1 << 20) - 1)
HIT = "array<struct<item_id: long, start: long, end: long, distance: int>>"


def word_distance(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits that turn ``pattern`` into some part of ``text`` ending at the returned position.

    Of equally good ends the first counts.  Each word of the text costs a few operations on integers with a bit per
    pattern word.
    """
    m = len(pattern)
    at: dict[int, int] = {}
    for i, word in enumerate(pattern):
        at[word] = at.get(word, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best, end = m, 0
    for j, word in enumerate(text):
        same = at.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        if score < best:
            best, end = score, j + 1
    return best, end


class PassageIndex:
    """Pieces of a block of items, found by a hash of their first words.

    All pieces are probed by as many words as the shortest has, so a text is hashed once for all; the rest
    of a piece is then compared word by word.
    """

    def __init__(self, items: list[tuple[int, str]], error_share: float, shortest: int, longest: float = np.inf):
        words = split_words(pa.array([text for _, text in items], pa.string()))
        hashes = words.hashes()
        self.items: list[tuple[int, list[int], int]] = []
        pieces = []
        for (item_id, _), a, b in zip(items, words.first, words.first[1:]):
            m = int(b - a)
            if not max(shortest, 1) <= m <= longest:
                continue
            budget = min(int(m * error_share), m - 1)
            cuts = np.linspace(0, m, budget + 2).astype(int)
            pieces += [(len(self.items), int(x), int(y)) for x, y in zip(cuts, cuts[1:])]
            self.items.append((item_id, hashes[a:b].tolist(), budget))
        self.size = min((y - x for _, x, y in pieces), default=1)
        self.pieces: dict[int, list[tuple[int, int, list[int]]]] = {}
        for item, x, y in pieces:
            own = self.items[item][1][x:y]
            key = int(runs(np.array(own[:self.size], np.uint64), self.size)[0])
            self.pieces.setdefault(key, []).append((item, x, own))
        self.known = np.sort(np.array(list(self.pieces), np.uint64))
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self.known & _LOW] = True

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text its non-overlapping hits of each item, by position."""
        words = split_words(texts)
        hashes = words.hashes()
        found = runs(hashes, self.size)
        hit = np.flatnonzero(self.bits[found & _LOW])
        hit = hit[np.isin(found[hit], self.known)]
        places: dict[int, set[tuple[int, int]]] = {}
        for at, row in zip(hit.tolist(), (np.searchsorted(words.first, hit, side="right") - 1).tolist()):
            for item, start, own in self.pieces[int(found[at])]:
                if at + len(own) <= words.first[row + 1] and hashes[at:at + len(own)].tolist() == own:
                    places.setdefault(row, set()).add((item, at - int(words.first[row]) - start))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, candidates in places.items():
            a, b = int(words.first[row]), int(words.first[row + 1])
            done: dict[int, int] = {}  # item -> end of its last hit
            text = None
            for item, diagonal in sorted(candidates, key=lambda x: (x[1], x[0])):
                item_id, pattern, budget = self.items[item]
                low, high = max(diagonal - budget, 0), min(diagonal + len(pattern) + budget, b - a)
                low = max(low, done.get(item, 0))
                part = hashes[a + low:a + high].tolist()
                distance, end = word_distance(pattern, part)
                if distance > budget:
                    continue
                back, start = word_distance(pattern[::-1], part[:end][::-1])
                start, end = low + end - start, low + end
                done[item] = end
                text = text or texts[row].as_py().encode()
                at = int(words.offsets[row])
                begin, stop = int(words.starts[a + start]) - at, int(words.ends[a + end - 1]) - at
                chars = len(text[:begin].decode())
                out[row].append({"item_id": item_id, "start": chars,
                                 "end": chars + len(text[begin:stop].decode()), "distance": distance})
        return out


def find_passages(docs: DataFrame, items: DataFrame, error_share: float = 0.15, min_words: int = 8, shortest: int = 1,
                  block: int = 10_000, column: str = "hits") -> DataFrame:
    """``docs`` with a column of the benchmark passages in each text: item_id, start, end, distance.

    Positions count characters; the end is exclusive.  An item of m words may differ in ``int(m * error_share)``
    of them; one with fewer than ``min_words`` words must occur word for word, and one with fewer than ``shortest`` matches
    nothing, nor do NULL or empty texts.  Items are searched in blocks of about ``block``; each block's hits are stored
    before the next is read, so only one is in memory at a time.  All other columns pass through; one named
    ``column`` is replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    blocks = -(-items.count() // block)
    store = Store(spark, "passages")
    docs = docs.withColumn(column, F.array().cast(HIT))
    for i in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]
        # Short items apart: an index is probed by as many words as its shortest piece has.
        parts = [PassageIndex(rows, error_share, max(shortest, min_words)), PassageIndex(rows, 0.0, shortest, min_words - 1)]
        shared = [spark.sparkContext.broadcast(part) for part in parts if part.items]
        docs = docs.withColumn(column, F.concat(column, *(_searcher(index)(F.col("text").cast("string")) for index in shared)))
        if blocks > 1:
            docs = store(docs, "searched")
            for index in shared:
                index.destroy()
    return docs


def _searcher(index):
    """A column function that looks up a broadcast ``PassageIndex``."""
    @F.arrow_udf(HIT)
    def search(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        hits = [row for part in chunks([batch], "text") for row in index.value.search(part.column(0))]
        return pa.array(hits, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()),
                                                  ("end", pa.int64()), ("distance", pa.int32())])))
    return search


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark passage found in the documents: doc_id, item_id, start, end, distance."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return find_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet")).select("doc_id", F.inline("hits"))
