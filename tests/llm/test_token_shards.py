import zlib

import numpy as np

from hearthlink.llm.token_shards import permuted, read_shards, write_shards
from hearthlink.llm.tokens import document_encoder
from texts import odd_texts, prose


def test_permutation():
    for n in (1, 2, 3, 16, 17, 1000, 5000):
        places = permuted(np.arange(n), n, key=5)
        assert sorted(places) == list(range(n))
    assert (places != permuted(np.arange(n), n, key=6)).mean() > 0.9
    assert abs(np.corrcoef(np.arange(n), places)[0, 1]) < 0.1


def test_shards_hold_every_token_once(spark):
    texts = odd_texts() + [prose(i, 30 * i) for i in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    written = write_shards(spark, docs, length=64, shard_sequences=16)
    rows = {r.slot: r for r in written.collect()}
    assert sorted(rows) == list(range(len(rows))) and all(r.shard == s // 16 for s, r in rows.items())
    back = {r.slot: bytes(r.ids) for r in read_shards(written, length=64).collect()}
    assert {s: zlib.crc32(x) for s, x in back.items()} == {s: r.ids_crc32 for s, r in rows.items()}
    assert {r.slot for r in read_shards(written, first_slot=21, length=64).collect()} == {s for s in rows if s >= 21}
    ids = document_encoder(spark)(docs.select("text").toArrow().column(0).combine_chunks())
    got = np.concatenate([np.frombuffer(back[s], "<u2")[:rows[s].tokens] for s in rows])
    assert (np.bincount(got, minlength=1 << 16) == np.bincount(np.concatenate(ids), minlength=1 << 16)).all()
    assert {d for r in rows.values() for d in r.doc_ids} == set(range(len(texts)))


def test_empty_table(spark):
    assert write_shards(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
