"""Ranked lexical search of documents for a set of query texts.

Documents are reduced once to the query terms they hold.  They are then searched in shards, each with an inverted index
in memory.  The shortest lists of a query come first: their contributions are summed into accumulators until
the other lists together cannot lift a document without accumulator into the results.  From there on the
accumulators act as one more list, bounded by what they have summed, and documents are completed one block after
another; the long lists are only entered where a document can still reach the results.  Nothing that could
rank is skipped, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store
from hearthlink.llm.words import chunks, split_words

# Bytes of terms: ASCII letters and digits, and every character beyond ASCII.
TERM_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
SHARD_DOCUMENTS = 1 << 15
SHARD_POSTINGS = 1 << 23
BLOCK = 256  # documents completed at a time


def query_terms(texts: list[str | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Sorted hashes of all terms, and for each text the places of its terms in them and how often it has each."""
    words = split_words(pa.array(texts, pa.string()), TERM_BYTES)
    known, at = np.unique(words.hashes(), return_inverse=True)
    return known, [np.unique(at[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]


def _postings(docs: DataFrame, known) -> DataFrame:
    """(doc_id, length, terms, times) of every document with a term; only terms that queries hold are listed."""
    low = np.uint64((1 << 20) - 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.zeros(1 << 20, bool)
        near[known.value & low] = True
        n = max(len(known.value), 1)
        for batch in chunks(batches, "text"):
            words = split_words(batch.column("text"), TERM_BYTES)
            hashes, lengths = words.hashes(), np.diff(words.first)
            rows = np.repeat(np.arange(len(batch)), lengths)
            maybe = near[hashes & low]
            hashes, rows = hashes[maybe], rows[maybe]
            at = np.minimum(np.searchsorted(known.value, hashes), n - 1)
            hit = known.value[at] == hashes if len(known.value) else np.zeros(0, bool)
            pairs, times = np.unique(rows[hit] * n + at[hit], return_counts=True)
            borders = pa.array(np.searchsorted(pairs // n, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(borders, pa.array(x, pa.int32())) for x in (pairs % n, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "length", "terms", "times"]).filter(pa.array(lengths > 0))

    return docs.mapInArrow(reduce, "doc_id long, length long, terms array<int>, times array<int>")


class Shard:
    """An inverted index of some documents: a list per term with each document's contribution to the score."""

    def __init__(self, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 weights: np.ndarray, n_documents: int, total_length: int):
        damping = 12 * (75 + 25 * lengths * n_documents // total_length)
        by = np.argsort(terms, kind="stable")
        self.rows, times = rows[by], times[by].astype(np.int64)
        self.scores = weights[terms[by]] * (1_000_000_000 * times // (1000 * times + damping[self.rows]))
        self.first = np.searchsorted(terms[by], np.arange(len(weights) + 1))
        self.size = len(lengths)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by place) that can be among the ``k`` best of this shard, and their scores, all above zero."""
        lists = [(b - a, self.scores[a:b].max() * q, q, a, b) for q, a, b in zip(
            times.tolist(), self.first[terms].tolist(), self.first[terms + 1].tolist()) if b > a]
        lists = sorted(x for x in lists if x[1] > 0)
        rest = sum(int(x[1]) for x in lists)  # what the lists not yet summed can add to a document
        sums, least = np.zeros(self.size, np.int64), 1
        while lists and rest >= least:
            _, bound, q, a, b = lists.pop(0)
            sums[self.rows[a:b]] += q * self.scores[a:b]
            rest -= int(bound)
            if k < self.size:
                least = max(least, int(np.partition(sums, -k)[-k]))
        held = np.flatnonzero(sums + rest >= np.maximum(least, rest + 1))
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(held), BLOCK):
            block = held[at:at + BLOCK]
            block = block[sums[block] + rest >= least]
            total = sums[block]
            for _, _, q, a, b in lists:
                place = a + np.searchsorted(self.rows[a:b], block)
                hit = (place < b) & (self.rows[np.minimum(place, b - 1)] == block)
                total[hit] += q * self.scores[place[hit]]
            good = total >= least
            found, scores = np.append(found, block[good]), np.append(scores, total[good])
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
                found, scores = found[scores >= least], scores[scores >= least]
        return found, scores


def _search(postings: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_documents: int,
            total_length: int, k: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each shard for every query."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def rank(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        terms, times = (table[x].combine_chunks() for x in ("terms", "times"))
        rows = np.repeat(np.arange(len(table)), np.diff(terms.offsets.to_numpy()))
        queries, weights = shared.value
        shard = Shard(table["length"].to_numpy(), rows, terms.flatten().to_numpy(), times.flatten().to_numpy(), weights,
                      n_documents, total_length)
        ids = table["doc_id"].combine_chunks()
        order = ids.fill_null((1 << 63) - 1).to_numpy()
        for query, (own, often) in enumerate(queries):
            found, scores = shard.best(own, often, k)
            best = np.lexsort((order[found], -scores))[:k]
            if len(best):
                yield pa.RecordBatch.from_pydict({"query": np.full(len(best), query), "doc_id": ids.take(pa.array(found[best])),
                                                  "score": scores[best]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, size = [], 0, 0
        for batch in batches:
            held.append(batch)
            documents, size = documents + len(batch), size + len(batch.column("terms").flatten())
            if documents >= SHARD_DOCUMENTS or size >= SHARD_POSTINGS:
                yield from rank(held)
                held, documents, size = [], 0, 0
        if documents:
            yield from rank(held)

    return postings.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 20,
                   block_chars: int = 1 << 25) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs(doc_id, text, ...)`` for each of ``items(item_id, text, ...)``.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  A term weighs
    floor(1000 ln((2N + 2) / (2 df + 1))), where df of the N documents with any term hold it, and its occurrences count
    less the more there are and the longer the document is.  A document's score sums the item's terms, repeated
    ones each time.  Equal scores rank by doc_id; documents that score 0 are left out.

    NULL and empty texts hold no term, so such an item has no rows.  Rows that repeat a doc_id are documents of
    their own.  Items that agree in item_id and text count once.  Other columns are not read.  Items are
    searched in blocks of about ``block_chars`` characters, each against all documents.
    """
    store = Store(spark, "ranked_search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = (items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .where("text is not null").distinct())
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    results = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        terms, queries = query_terms([r.text for r in own])
        known = spark.sparkContext.broadcast(terms)
        postings = store(_postings(docs, known), "postings")
        known.destroy()
        n, total = postings.agg(F.count("*"), F.sum("length")).first()
        held = np.zeros(len(terms), np.int64)
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[row.term] = row["count"]
        weights = np.floor(1000 * np.log((2 * n + 2) / (2 * held + 1))).astype(np.int64)
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)], "query long, item_id long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = _search(postings, queries, weights, n, total or 1, k)
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        results.append(store(found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.union(more)
    return ranked


def benchmark_rankings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most."""
    return rank_documents(spark, spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
