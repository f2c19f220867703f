"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

# Split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 1  # id that closes every document
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256  # the vocabulary's one special token, also where a text spells it out


def document_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> Callable[[pa.Array], list[np.ndarray]]:
    """A function for use in tasks: texts to unsigned 16-bit ids, each list closed by ``END_OF_TEXT``.

    A NULL text counts as empty.  ``SPECIAL`` in a text becomes its one id.  The vocabulary file is read once here (1 MB) and
    sent to the tasks, so workers need no local copy.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = spark.sparkContext.broadcast(dict(
            (base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines)))
    made = []

    def encode(texts: pa.Array) -> list[np.ndarray]:
        if not made:
            made.append(tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks.value,
                                          special_tokens={SPECIAL: SPECIAL_ID}))
        whole = (made[0].encode_to_numpy(text or "", allowed_special="all") for text in texts.to_pylist())
        return [np.append(ids, END_OF_TEXT).astype(np.uint16) for ids in whole]

    return encode
