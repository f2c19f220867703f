import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from hearthlink.llm.packing import hilbert_key, pack_documents
from texts import odd_texts, prose


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_key(grid, bits=3)
    assert sorted(keys) == list(range(512))
    walk = grid[np.argsort(keys)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_pieces_cover_every_token_once(spark):
    texts = odd_texts() + ["a  b   c \n d\t e", "it's   <|endoftext|> 12,5", "<|endoftext|>", "x<|endoftext|><|endoftext|>\n y", "x  y", " é  ü"] + [prose(i, 40 * i) for i in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = pack_documents(spark, docs, length=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(own[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert zlib.crc32(ids[at:at + r.length].tobytes()) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
