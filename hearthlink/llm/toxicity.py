"""Toxicity of texts from their nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over telling terms: words and word beginnings that are more
frequent in toxic examples than chance allows.  The examples lie in an inverted index cut into blocks.  The largest
weight of each term in a block bounds the similarity of everything in it, so blocks that cannot hold one of the nearest
examples are skipped.  The nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store
from hearthlink.llm.words import LETTERS, chunks, split_words

BEGINNINGS = (4, 5, 6)  # bytes of a word's beginning that count as terms, which catches inflected forms
TERMS = 4096
CERTAINTY = 6.0  # standard deviations by which a term exceeds its expected count in toxic examples
BLOCK = 64
THRESHOLD = 0.3


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a batch of texts, and the row of each."""
    words = split_words(column, LETTERS)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    terms, rows = [words.hashes()], [row]
    for i, length in enumerate(BEGINNINGS):
        longer = words.ends - words.starts > length
        terms.append(words.hashes(length)[longer] + np.uint64(i + 1))
        rows.append(row[longer])
    return np.concatenate(terms).view(np.int64), np.concatenate(rows)


class Vocabulary:
    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.near = np.zeros(1 << 20, bool)
        self.near[self.terms & ((1 << 20) - 1)] = True

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, times) of the known terms in a batch, sorted."""
        terms, rows = _terms(column)
        maybe = self.near[terms & ((1 << 20) - 1)]
        terms, rows = terms[maybe], rows[maybe]
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = self.terms[at] == terms if len(self.terms) else np.zeros(0, bool)
        both, times = np.unique(rows[hit] * len(self.terms) + at[hit], return_counts=True)
        return both // max(len(self.terms), 1), both % max(len(self.terms), 1), times


class ExampleIndex:
    """Labelled examples as unit vectors, in blocks of similar ones, with each block's largest weight per term."""

    def __init__(self, vocabulary: Vocabulary, idf: np.ndarray, ids: list, toxic: np.ndarray, votes: np.ndarray,
                 counts: tuple[np.ndarray, np.ndarray, np.ndarray], k: int):
        self.vocabulary, self.idf, self.k = vocabulary, idf, k
        rows, terms, times = counts
        full = np.unique(rows)
        self.base = float((votes * toxic)[np.setdiff1d(np.arange(len(ids)), full)].sum()
                          / max(votes[np.setdiff1d(np.arange(len(ids)), full)].sum(), 1e-9))
        self.prior = float((votes * toxic).sum() / max(votes.sum(), 1e-9))
        vectors = np.zeros((len(full), len(idf)), np.float32)
        vectors[np.searchsorted(full, rows), terms] = (1 + np.log(times)) * idf[terms]
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        order = np.lexsort((vectors.max(axis=1), vectors.argmax(axis=1))) if len(full) else np.zeros(0, int)
        vectors, full = vectors[order], full[order]
        self.ids, self.toxic, self.votes = [ids[i] for i in full], toxic[full], votes[full]
        starts = np.arange(0, len(full), BLOCK)
        self.bounds = np.maximum.reduceat(vectors, starts, axis=0).T if len(full) else np.zeros((len(idf), 0), np.float32)
        at, term = np.nonzero(vectors)
        by = np.lexsort((at, term, at // BLOCK))
        self.examples, self.weights = at[by], vectors[at[by], term[by]]
        self.lists = np.searchsorted((at // BLOCK * len(idf) + term)[by], np.arange(len(starts) * len(idf) + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine, and these cosines."""
        bound = weights @ self.bounds[terms]
        found, similar = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(found) == self.k and bound[block] * (1 + 1e-6) < similar[-1]:
                break
            score = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                a, b = self.lists[block * len(self.idf) + term:][:2]
                score[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(score)
            found, similar = np.append(found, hit + block * BLOCK), np.append(similar, score[hit])
            best = np.lexsort((found, -similar))[:self.k]
            found, similar = found[best], similar[best]
        return found, similar

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        rows, terms, times = self.vocabulary.counts(column)
        scores, evidence = np.full(len(column), self.base), [[] for _ in range(len(column))]
        borders = np.flatnonzero(np.diff(rows, prepend=-1, append=-1)) if len(rows) else np.zeros(0, int)
        for a, b in zip(borders, borders[1:]):
            weights = (1 + np.log(times[a:b])) * self.idf[terms[a:b]]
            found, similar = self.nearest(terms[a:b], weights / np.linalg.norm(weights))
            if len(found):
                vote = similar ** 2 * self.votes[found]
                # One weak vote for the overall share keeps a single faint likeness from deciding.
                doubt = 0.1 * self.votes[found].mean()
                scores[rows[a]] = (vote @ self.toxic[found] + doubt * self.prior) / (vote.sum() + doubt)
                evidence[rows[a]] = [{"doc_id": self.ids[i], "similarity": float(s), "toxic": int(self.toxic[i])}
                                     for i, s in zip(found[:3], similar)]
        return np.clip(scores, 0, 1), evidence


def _examples(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """(doc_id, toxic, text) of up to ``per_class`` labelled documents of each class, picked by hash, and class sizes."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    some = [labels.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for x in (0, 1)]
    return docs.join(F.broadcast(some[0].union(some[1])), "doc_id").select("doc_id", "toxic", "text"), sizes


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None, per_class: int = 4000,
                   k: int = 15, most_terms: int = TERMS) -> DataFrame:
    """``docs(doc_id, text, ...)`` with toxicity (0 to 1) and evidence (the nearest examples: doc_id, similarity, toxic).

    ``labels(doc_id, toxic)`` names the rows to learn from, in ``labelled`` if given, else in ``docs``.  At most ``per_class``
    of each class serve as examples; term frequencies come from all of ``docs``.  Texts are compared by the ``most_terms`` most
    telling terms of the examples.  Texts without telling terms,
    NULL and empty ones among them, get the share of toxic examples without such terms.  All rows and other columns are
    kept.
    """
    store = Store(docs.sparkSession, "toxicity")
    texts = docs.select(F.col("text").cast("string").alias("text"))
    labelled = (docs if labelled is None else labelled).select("doc_id", F.col("text").cast("string").alias("text"))
    examples, sizes = _examples(labelled, labels, per_class)
    examples = store(examples, "examples")
    n_clean, n_toxic = (examples.where(F.col("toxic") == x).count() for x in (0, 1))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            terms, rows = _terms(batch.column("text"))
            pairs = np.unique(np.rec.fromarrays([terms, rows], names="term,row"))
            toxic = batch.column("toxic").to_numpy()[pairs["row"]]
            distinct, at = np.unique(pairs["term"], return_inverse=True)
            yield pa.RecordBatch.from_pydict({"term": distinct, "n": np.bincount(at, minlength=len(distinct)),
                                              "t": np.bincount(at, toxic, len(distinct)).astype(np.int64)})

    # Expected share of toxic examples among those with a term, had the term no meaning.
    p = n_toxic / max(n_clean + n_toxic, 1)
    excess = (F.col("t") - F.col("n") * p) / F.sqrt(F.col("n") * p * (1 - p) + 1e-9)
    telling = (examples.mapInArrow(count_terms, "term long, n long, t long").groupBy("term")
               .agg(F.sum("n").alias("n"), F.sum("t").alias("t")).withColumn("excess", excess)
               .where(F.col("excess") >= CERTAINTY).orderBy(F.desc("excess"), "term").limit(most_terms))
    vocabulary = Vocabulary(np.array([r.term for r in telling.collect()], np.int64))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(vocabulary.terms), np.int64), 0
        for batch in chunks(batches, "text"):
            total += np.bincount(vocabulary.counts(batch.column("text"))[1], minlength=len(total))
            n += len(batch)
        yield pa.RecordBatch.from_pydict({"at": np.arange(-1, len(total)), "n": np.append([n], total)})

    counted = dict(texts.mapInArrow(frequencies, "at long, n long").groupBy("at").agg(F.sum("n")).collect())
    idf = np.log((1 + counted.get(-1, 0)) / (1 + np.array([counted.get(i, 0) for i in range(len(vocabulary.terms))]))) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows, terms, times = vocabulary.counts(batch.column("text"))
            borders = np.searchsorted(rows, np.arange(len(batch) + 1))
            parts = list(zip(borders, borders[1:]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"),
                "terms": pa.array([terms[a:b] for a, b in parts], pa.list_(pa.int64())),
                "times": pa.array([times[a:b] for a, b in parts], pa.list_(pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = examples.mapInArrow(vectors, f"doc_id {kind}, toxic int, terms array<long>, times array<long>").collect()
    rows.sort(key=lambda r: (str(r.doc_id), r.toxic, r.terms))
    flat = lambda name: np.array([x for r in rows for x in r[name]], np.int64)
    toxic = np.array([r.toxic for r in rows], np.int64)
    votes = np.where(toxic == 1, sizes.get(1, 0) / max(n_toxic, 1), sizes.get(0, 0) / max(n_clean, 1))
    index = docs.sparkSession.sparkContext.broadcast(ExampleIndex(
        vocabulary, idf, [r.doc_id for r in rows], toxic, votes,
        (np.repeat(np.arange(len(rows)), [len(r.terms) for r in rows]), flat("terms"), flat("times")), k))
    return docs.withColumn("_found", _scorer(index, examples.schema["doc_id"].dataType.simpleString())(
        F.col("text").cast("string"))).withColumns({"toxicity": F.col("_found.score"), "evidence": F.col("_found.evidence")}).drop("_found")


def _scorer(index, id_type: str):
    """A column function that scores texts against a broadcast ``ExampleIndex``."""
    @F.arrow_udf(f"struct<score: double, evidence: array<struct<doc_id: {id_type}, similarity: double, toxic: int>>>")
    def score(texts: pa.Array) -> pa.Array:
        parts = [index.value.score(part.column(0)) for part in chunks([pa.RecordBatch.from_arrays([texts], ["text"])], "text")]
        ids = pa.array(index.value.ids[:1]).type if index.value.ids else pa.int64()
        near = pa.struct([("doc_id", ids), ("similarity", pa.float64()), ("toxic", pa.int32())])
        return pa.StructArray.from_arrays([pa.array([x for s, _ in parts for x in s], pa.float64()),
                                           pa.array([x for _, e in parts for x in e], pa.list_(near))], ["score", "evidence"])
    return score


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return score_toxicity(docs, labels).where(F.col("toxicity") < threshold).drop("toxicity", "evidence")


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels of three quarters of the documents; the others stay out of all training."""
    return spark.read.parquet(f"{base}/labels.parquet").where(~held_out())


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic every document is, with its nearest labelled examples."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, training_labels(spark, base)).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
