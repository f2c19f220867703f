"""Token sequences in training order, as binary shards with a fixed stride.

A keyed Feistel network permutes the numbers of all sequences, so each gets a global slot without a random sort: the
order is uniform-looking, repeatable from the key, and any slot's place is known.  Shard ``slot // shard_sequences`` holds
the sequence at byte ``slot % shard_sequences * stride``, so a reader can resume at any slot with one seek.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store
from hearthlink.llm.tokens import document_encoder
from hearthlink.llm.words import chunks, mix

ROUNDS = 6
PADDING = 0  # fills the last sequence of a partition


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The places of ``numbers`` in a keyed permutation of 0 to n - 1.

    The network permutes the next larger power of four; numbers that land outside walk on until they are inside.
    """
    half = max(1, -(-max(n - 1, 1).bit_length() // 2))
    low, bits = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key & (1 << 64) - 1], np.uint64)))

    def shuffle(x: np.ndarray) -> np.ndarray:
        left, right = x >> bits, x & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        return left << bits | right

    out = shuffle(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= n)):
        out[outside] = shuffle(out[outside])
    return out.astype(np.int64)


def _sequences(docs: DataFrame, length: int, tokenizer_dir: str | None) -> DataFrame:
    """(part, at, tokens, doc_ids, ids): each partition's documents in a row, cut into sequences."""
    encode = document_encoder(docs.sparkSession, tokenizer_dir)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        held, owners, doc_type = np.zeros(0, np.uint16), [], None  # owners: [doc_id, tokens left of it]

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal at
            n = -(-len(tokens) // length)
            lists = []
            for i in range(n):
                room, own = length, []
                while room and owners:
                    own.append(owners[0][0])
                    taken = min(room, owners[0][1])
                    room -= taken
                    owners[0][1] -= taken
                    if owners[0][1]:
                        break
                    owners.pop(0)
                lists.append(own)
            full = np.full(n * length, PADDING, "<u2")
            full[:len(tokens)] = tokens
            out = pa.RecordBatch.from_pydict({
                "part": np.full(n, part, np.int32), "at": np.arange(at, at + n),
                "tokens": np.minimum(length, len(tokens) - length * np.arange(n)),
                "doc_ids": pa.array(lists, pa.list_(doc_type)),
                "ids": pa.array([x.tobytes() for x in full.reshape(-1, length)], pa.binary())})
            at += n
            return out

        for batch in chunks(batches, "text"):
            doc_type = batch.schema.field("doc_id").type
            ids = encode(batch.column("text"))
            owners += [[d, len(x)] for d, x in zip(batch.column("doc_id").to_pylist(), ids)]
            held = np.concatenate([held, *ids])
            if full := len(held) // length * length:
                yield rows(held[:full])
                held = held[full:]
        if len(held):
            yield rows(held)

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, f"part int, at long, tokens long, doc_ids array<{kind}>, ids binary"))


def write_shards(spark: SparkSession, docs: DataFrame, key: int = 1, length: int = 2048, shard_sequences: int = 4096,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Write every row of ``docs(doc_id, text, ...)`` as token sequences in training order.

    Returns one row per sequence: slot, shard, path (of its shard), tokens (those that are not padding), doc_ids, and
    ids_crc32 of its bytes (little-endian 16-bit ids).  A NULL or empty text is one end-of-text token.  Repeated rows
    are written each.  The files lie in the session's shared folder; those of tasks that were lost are not referred to.
    """
    store = Store(spark, "token_shards")
    found = store(_sequences(docs, length, tokenizer_dir), "sequences", compression="zstd",
                  **{"parquet.compression.codec.zstd.level": "6"})
    counts = dict(found.groupBy("part").count().collect())
    offsets = np.zeros(max(counts, default=0) + 2, np.int64)
    for part, n in counts.items():
        offsets[part + 1] = n
    offsets = np.cumsum(offsets)
    folder = store.path("shards")

    @F.arrow_udf("long")
    def slot(part: pa.Array, at: pa.Array) -> pa.Array:
        return pa.array(permuted(offsets[part.to_numpy()] + at.to_numpy(), int(offsets[-1]), key))

    @F.arrow_udf("binary")
    def packed(ids: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=6)
        return pa.array([packer.compress(x.as_buffer()) for x in ids], pa.binary())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        shard, out, name = None, None, ""
        try:
            for batch in batches:
                paths, sums = [], []
                for own, ids in zip(batch.column("shard").to_pylist(), batch.column("ids")):
                    if own != shard:
                        if out:
                            out.close()
                        shard, name = own, f"{own:08d}-{uuid.uuid4().hex}.bin"
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    raw = unpack(ids.as_buffer())
                    out.write(raw)
                    paths.append(f"{folder}/{name}")
                    sums.append(zlib.crc32(raw))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(x) for x in ("slot", "shard", "tokens", "doc_ids")), pa.array(paths, pa.string()),
                     pa.array(sums, pa.int64())], ["slot", "shard", "tokens", "doc_ids", "path", "ids_crc32"])
        finally:
            if out:
                out.close()

    kind = found.schema["doc_ids"].dataType.simpleString()
    # Each sequence is compressed for the shuffle, which Spark's own codec does less well.
    ordered = (found.withColumns({"slot": slot("part", "at"), "ids": packed("ids")})
               .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
               .repartitionByRange("shard").sortWithinPartitions("slot").select("slot", "shard", "tokens", "doc_ids", "ids"))
    return store(ordered.mapInArrow(write, f"slot long, shard long, tokens long, doc_ids {kind}, path string, ids_crc32 long"),
                 "written")


def read_shards(written: DataFrame, first_slot: int = 0, length: int = 2048) -> DataFrame:
    """(slot, ids): the sequences from ``first_slot`` on, read from the shards that ``write_shards`` has listed."""
    stride = 2 * length
    shards = (written.where(F.col("slot") >= first_slot).groupBy("path")
              .agg(F.min("slot").alias("first"), F.count("*").alias("n"), F.min("shard").alias("shard")))
    starts = written.groupBy("path").agg(F.min("slot").alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, name = fs.FileSystem.from_uri(row["path"])
                with files.open_input_file(name) as shard:
                    shard.seek((row["first"] - row["start"]) * stride)
                    for at in range(0, row["n"], 256):
                        n = min(256, row["n"] - at)
                        raw = shard.read(n * stride)
                        yield pa.RecordBatch.from_pydict({
                            "slot": np.arange(n) + row["first"] + at,
                            "ids": pa.array([raw[i * stride:(i + 1) * stride] for i in range(n)], pa.binary())})

    work = shards.join(starts, "path").select("path", "first", "n", "start")
    return work.repartition("path").mapInArrow(read, "slot long, ids binary")


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token shards in training order: where each sequence lies and which documents it holds."""
    return write_shards(spark, spark.read.parquet(f"{base}/documents.parquet"))
