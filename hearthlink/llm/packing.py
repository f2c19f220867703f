"""Packing of documents into token sequences along a space-filling curve.

Each document's token counts are hashed to a vector, projected to a few dimensions and placed on a Hilbert
curve, so that neighbours on the curve use similar tokens.  A range sort by curve position brings them
together, and each range is packed in that order: sequences are filled to the last token and documents are
cut where a sequence ends.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store
from hearthlink.llm.tokens import document_encoder
from hearthlink.llm.words import chunks

DIMENSIONS = 3
_BITS = 16  # of the curve's resolution in each dimension
_HASHED = 4096


def hilbert_key(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points, one row each, with ``bits`` bits a coordinate."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:  # undo the rotations of the sub-cubes, from the coarsest level down
        low = level - 1
        for i in range(n):
            here = (x[i] & level) != 0
            swap = np.where(here, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(here, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):  # Gray decoding
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> b) & 1)
    return key


def _tokenised(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """(doc_id, ids, place): little-endian 16-bit ids and the projected token vector."""
    encode = document_encoder(docs.sparkSession, tokenizer_dir)
    axes = np.random.default_rng(7).standard_normal((_HASHED, DIMENSIONS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            ids = encode(batch.column("text"))
            places = []
            for own in ids:
                counts = np.sqrt(np.bincount(own % _HASHED, minlength=_HASHED))
                places.append(counts @ axes / np.linalg.norm(counts))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "ids": pa.array([x.astype("<u2").tobytes() for x in ids], pa.binary()),
                                              "place": pa.array(places, pa.list_(pa.float64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, ids binary, place array<double>"))


def pack_documents(spark: SparkSession, docs: DataFrame, length: int = 2048, tokenizer_dir: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs(doc_id, text, ...)`` into sequences of ``length`` tokens (a power of two).

    Returns one row per piece: doc_id, start (tokens of its document before it), length, ids_crc32 (of its
    little-endian 32-bit ids), doc_tokens, sequence_id, offset (in the sequence) and, if asked for, ids
    (32-bit, binary).  A NULL or empty text is one end-of-text token.  Repeated rows are packed each.  What is
    left at the end of a range is cut into sequences whose lengths are powers of two, so nothing is padded.
    """
    store = Store(spark, "packing")
    tokens = store(_tokenised(docs, tokenizer_dir), "tokens")
    stats = tokens.agg(*(f(F.col("place")[i]).alias(f"{name}{i}") for i in range(DIMENSIONS)
                         for name, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    mean = np.array([stats[f"mean{i}"] or 0.0 for i in range(DIMENSIONS)])
    spread = np.array([stats[f"spread{i}"] or 1.0 for i in range(DIMENSIONS)])

    @F.pandas_udf("long")
    def curve(place: pd.Series) -> pd.Series:
        scaled = (np.stack(place.to_numpy()) - mean) / spread
        share = 1 / (1 + np.exp(-1.702 * np.clip(scaled, -12, 12)))  # near the normal distribution function
        return pd.Series(hilbert_key(np.minimum(share * (1 << _BITS), (1 << _BITS) - 1)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids binary" * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting: deque = deque()  # [document, its ids, position of the first one not yet packed]
        held = 0
        rows: list[tuple] = []

        def fill(size: int) -> None:
            nonlocal held, sequence
            at = 0
            while at < size:
                document, ids, start = waiting[0]
                taken = min(size - at, len(ids) - start)
                piece = ids[start:start + taken].astype("<u4").tobytes()
                rows.append((document, start, taken, zlib.crc32(piece), len(ids), sequence, at)
                            + ((piece,) if with_ids else ()))
                at += taken
                if start + taken == len(ids):
                    waiting.popleft()
                else:
                    waiting[0][2] += taken
            held -= size
            sequence += 1

        def packed() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * (7 + with_ids)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
            types = [doc_type] + [pa.int64()] * 6 + [pa.binary()]
            out = pa.RecordBatch.from_pydict({n: pa.array(c, t) for n, c, t in zip(names, columns, types)})
            rows.clear()
            return out

        doc_type = pa.int64()
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for document, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                own = np.frombuffer(ids.as_buffer(), "<u2")
                waiting.append([document, own, 0])
                held += len(own)
                while held >= length:
                    fill(length)
                if len(rows) >= 4096:
                    yield packed()
        while held:
            fill(1 << (held.bit_length() - 1))
        if rows:
            yield packed()

    return (tokens.withColumn("curve", curve("place")).repartitionByRange("curve", "doc_id")
            .sortWithinPartitions("curve", "doc_id", "ids").select("doc_id", "ids").mapInArrow(pack, schema))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, neighbours on the curve together."""
    return pack_documents(spark, spark.read.parquet(f"{base}/documents.parquet"))
