"""Exact similarity join of texts on their word shingles, reported as groups of linked documents.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold.  All links
between different texts count, yet no group is expanded into all its pairs:

1. Every shingle is counted over all texts in a table of fixed size, which orders shingles rare first.  The
   order only has to be the same everywhere for the result to be exact; the counts make it selective.
2. Texts with equal sets collapse to one set.
3. Two sets that reach the threshold share a shingle in their prefixes (the rarest ones).  Of the two, the set
   whose prefix ends first can match only those of its prefix shingles that other prefixes hold too, which
   sharpens the length and positional filters.
4. In each shingle's posting list the members are first compared with one hub, the best connected set.  That
   links the bulk of a group of near copies with as many comparisons as it has members.
5. What the hubs left apart is compared pair by pair: every pair of posting-list members in different groups
   that passes the filters, once, at the first shingle it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.components import connected_components
from hearthlink.llm.storage import Store
from hearthlink.llm.words import chunks, split_words, shingles

_BLOCK = 1 << 12  # shingle counts travel in blocks of this many
_FILTER_BITS = 1 << 27  # size of the membership bitmap for texts to compare
_HEAD = 16  # shared shingles remembered to report a pair only once


def _least_overlap(n: Column, m: Column, percent: int) -> Column:
    """Smallest intersection that lets sets of n and m elements reach the threshold."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _shingle_counts(docs: DataFrame, size: int, slots: int) -> np.ndarray:
    """Rarity class (0 to 127) by hash slot, from the shingles of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.uint32)
        for batch in chunks(batches, "text"):
            found, _ = shingles(split_words(batch.column(0)), size)
            at, times = np.unique(found & np.uint64(slots - 1), return_counts=True)
            total[at] += times.astype(np.uint32)
        full = np.flatnonzero(total.reshape(-1, _BLOCK).any(axis=1))
        for at in range(0, len(full), 64):
            part = full[at:at + 64]
            yield pa.RecordBatch.from_pydict({"block": pa.array(part, pa.int32()),
                                              "counts": [total[b * _BLOCK:(b + 1) * _BLOCK].tobytes() for b in part]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = sums.setdefault(block, np.zeros(_BLOCK, np.int64))
                own += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(list(sums), pa.int32()),
            "classes": pa.array([np.minimum(127, 4 * np.log2(1 + x)).astype(np.uint8).tobytes()
                                 for x in sums.values()], pa.binary())})

    classes = np.zeros(slots, np.uint8)
    blocks = (docs.select("text").mapInArrow(count, "block int, counts binary")
              .repartition("block").mapInArrow(add, "block int, classes binary"))
    for row in blocks.toLocalIterator():
        classes[row.block * _BLOCK:(row.block + 1) * _BLOCK] = np.frombuffer(row.classes, np.uint8)
    return classes


def _ordered_sets(column: pa.Array, size: int, classes: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted integers whose order is rare first."""
    found, first = shingles(split_words(column), size)
    rarity = classes[(found & np.uint64(len(classes) - 1)).astype(np.int64)].astype(np.int64)
    keys = (rarity << 56) | (found >> np.uint64(8)).astype(np.int64)
    return [np.unique(keys[a:b]) for a, b in zip(first, first[1:])]


def _set_id(items: np.ndarray) -> int:
    return int.from_bytes(blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)


def _prefixes(docs: DataFrame, size: int, percent: int, classes) -> DataFrame:
    """(doc_id, n, set_id, prefix) of every document; an empty set has no set_id and no prefix."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = _ordered_sets(batch.column("text"), size, classes.value)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                "prefix": pa.array([s[:len(s) - -(-percent * len(s) // 100) + 1] if len(s) else None for s in sets],
                                   pa.list_(pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id {kind}, n long, set_id long, prefix array<long>")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bit of every key's hash is set."""
    bit = F.pmod("key", F.lit(_FILTER_BITS)) + 1  # Spark numbers a bitmap's values from 1
    rows = (keys.groupBy(F.bitmap_bucket_number(bit).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    bits = np.zeros(_FILTER_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        at = (row.part - 1) * len(part)
        bits[at:at + len(part)] = part
    return bits


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int, classes, store: Store) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets reach the threshold, compared element by element and stored.

    Only texts that occur in a pair are hashed again: a bitmap of their keys passes them (and a few others,
    which the join then drops).
    """
    spark = docs.sparkSession
    wanted = (pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
              .join(sets.select("set_id", "doc_id"), "set_id"))
    bits = spark.sparkContext.broadcast(_bitmap(wanted.select(F.xxhash64("doc_id").alias("key"))))

    def hash_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed():
            for batch in batches:
                at = batch.column("bit").to_numpy()
                yield batch.filter(pa.array((bits.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
        for batch in chunks(passed(), "text"):
            found = _ordered_sets(batch.column("text"), size, classes.value)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([_set_id(s) if len(s) else None for s in found], pa.int64()),
                "items": pa.array([s.tobytes() for s in found], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.linspace(0, 1 << 56, 17)[1:-1].astype(np.int64)
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
                both = len(x) + len(y)
                # Suffix filter: sets that differ too much in the counts of some hash ranges cannot reach it.
                apart = np.abs(np.bincount(np.searchsorted(edges, x & ((1 << 56) - 1)), minlength=16)
                               - np.bincount(np.searchsorted(edges, y & ((1 << 56) - 1)), minlength=16)).sum()
                if (both - apart) / 2 * (100 + percent) < percent * both:
                    keep.append(False)
                    continue
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (both - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    bit = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS)).alias("bit")
    again = (docs.select("text", bit).mapInArrow(hash_again, "id long, items binary")
             .where("id is not null").groupBy("id").agg(F.first("items").alias("items")))
    links = store(pairs.join(again.select(F.col("id").alias("a"), F.col("items").alias("x")), "a")
                  .join(again.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
                  .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "links")
    bits.destroy()
    return links


def similar_documents(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80,
                      slots: int = 1 << 22) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs(doc_id, text, ...)``.

    A document's set holds its distinct runs of ``size`` words, or its whole word sequence if it has fewer.
    Documents link when 100 * intersection >= percent * union; ``component_id`` is the smallest doc_id that
    links reach.  A NULL, empty or blank text has an empty set, links with nothing and keeps its own doc_id.
    Rows that repeat a doc_id are documents of their own; NULL ids are ignored when the smallest is taken.
    Extra columns are not read.  ``slots`` (a power of two) sizes the table of shingle counts.
    """
    store = Store(spark, "similar_documents")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    classes = spark.sparkContext.broadcast(_shingle_counts(docs, size, slots))
    members = store(_prefixes(docs, size, percent, classes), "prefixes")
    sets = store(members.where("set_id is not null").groupBy("set_id")
                 .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix")),
                 "sets")

    postings = sets.select("set_id", F.posexplode("prefix").alias("pos", "item"))
    common = postings.groupBy("item").agg(F.count("*").alias("k")).where("k > 1").select("item")
    # One row per set with its shared prefix shingles (as many as its own prefix holds at most).  `reach` is the
    # largest overlap the set can have with any whose prefix ends (at shingle `last`) no earlier: what such a set has of
    # this prefix, its own prefix holds.  One whose prefix ends earlier can hold more of it, behind its prefix.
    shared = (postings.join(common, "item").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "item"))).alias("shared")))
    own = store(shared.join(sets.select("set_id", "n", F.size("prefix").alias("p"), F.element_at("prefix", -1).alias("last")),
                            "set_id")
                .withColumn("degree", F.size("shared"))
                .withColumn("reach", F.col("n") - F.col("p") + F.col("degree")), "shared")
    lists = own.select("set_id", "n", "last", "reach", "degree", F.posexplode("shared").alias("before", "at")).select(
        "set_id", "n", "last", "reach", "degree", "before", "at.pos", "at.item")

    def may_link(a: str, b: str, shared_before: Column) -> Column:
        """Length and positional filters for two entries of a shingle's list."""
        of = lambda side, name: F.col(f"{side}.{name}")
        need = _least_overlap(of(a, "n"), of(b, "n"), percent)
        rest = F.least(of(a, "n") - of(a, "pos"), of(b, "n") - of(b, "pos"))
        reach = F.when(of(a, "last") <= of(b, "last"), of(a, "reach")).otherwise(of(b, "reach"))
        return ((of(a, "n") * 100 >= of(b, "n") * percent) & (of(b, "n") * 100 >= of(a, "n") * percent)
                & (reach >= need) & (shared_before + rest >= need))

    hubs = (lists.groupBy("item")
            .agg(F.max(F.struct("degree", "set_id", "n", "last", "reach", "pos", "before")).alias("hub"))
            .select("item", "hub.*"))
    stars = (lists.alias("l").join(hubs.alias("h"), "item")
             .where("l.set_id <> h.set_id").where(may_link("l", "h", F.least("l.before", "h.before")))
             .select(F.least("l.set_id", "h.set_id").alias("a"), F.greatest("l.set_id", "h.set_id").alias("b"))
             .distinct())
    links = _linked(store(stars, "stars"), sets, docs, size, percent, classes, store)
    groups = connected_components(links, store)

    labelled = store(lists.join(groups, lists.set_id == groups.node, "left").drop("node")
                     .withColumn("component", F.coalesce("component", "set_id")), "labelled")
    # Each pair in different groups has a side outside the list's largest group, so only those rows lead.
    largest = (labelled.groupBy("item", "component").agg(F.count("*").alias("k"))
               .groupBy("item").agg(F.max_by("component", F.struct("k", "component")).alias("main"),
                                    F.count("*").alias("groups"))
               .where("groups > 1").select("item", "main"))
    heads = own.select("set_id", F.slice("shared.item", 1, _HEAD).alias("head"))
    open_lists = store(labelled.join(largest, "item").join(heads, "set_id")
                       .withColumn("earlier", F.expr(f"slice(head, 1, least(before, {_HEAD}))")).drop("head"), "open_lists")
    rest = (open_lists.where("component <> main").alias("l").join(open_lists.alias("r"), "item")
            .where("l.component <> r.component and (r.component = r.main or l.set_id < r.set_id)")
            .where(may_link("l", "r", F.lit(0)) | (F.greatest("l.before", "r.before") > _HEAD))
            .where(may_link("l", "r", F.least("l.before", "r.before")))
            .where(~F.arrays_overlap("l.earlier", "r.earlier"))
            .select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b"))
            .distinct())
    more = _linked(store(rest, "rest"), sets, docs, size, percent, classes, store)
    classes.destroy()
    if not more.isEmpty():
        groups = connected_components(links.union(more), store)

    grouped = (members.where("set_id is not null").select("doc_id", "n", "set_id")
               .join(groups, F.col("set_id") == groups.node, "left")
               .select("doc_id", "n", F.coalesce("component", "set_id").alias("component")))
    names = store(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")), "names")
    return (grouped.join(names, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .union(members.where("set_id is null").select("doc_id", "n", "doc_id")))


def distinct_documents(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of linked ones: that with the smallest doc_id.

    Of repeated rows (same doc_id and text) one stays.  Documents without words are not linked and stay.  Only documents
    that may go are shuffled: a bitmap of fixed size lets the others pass.
    """
    store = Store(spark, "distinct_documents")
    key = F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text"))
    groups = store(similar_documents(spark, docs.select(key.alias("doc_id"), "text"), size, percent)
                   .select(F.col("doc_id").alias("_key"), "component_id"), "groups")
    copies = store(groups.where("_key <> component_id").select("_key").distinct(), "copies")
    repeated = groups.groupBy("_key").agg(F.count("*").alias("k")).where("k > 1").select("_key")
    bits = spark.sparkContext.broadcast(_bitmap(copies.union(repeated).select(F.xxhash64("_key").alias("key"))))

    @F.arrow_udf("boolean")
    def may_go(bit: pa.Array) -> pa.Array:
        at = bit.to_numpy()
        return pa.array((bits.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    marked = docs.withColumn("_key", key).withColumn("_go", may_go(F.pmod(F.xxhash64("_key"), F.lit(_FILTER_BITS))))
    rest = marked.where("_go").join(copies, "_key", "left_anti").dropDuplicates(["_key"])
    return marked.where("not _go").select(docs.columns).union(rest.select(docs.columns))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity of 0.8 or more."""
    return similar_documents(spark, spark.read.parquet(f"{base}/documents.parquet"))
