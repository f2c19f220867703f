import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hearthlink.llm import ranked_search
from hearthlink.llm.ranked_search import rank_documents
from texts import odd_texts, prose


def plain_ranking(docs, items, k=20):
    terms = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
             for i, t in docs}
    terms = {i: t for i, t in terms.items() if t}
    n, total = len(terms), sum(sum(t.values()) for t in terms.values())
    df = Counter(x for t in terms.values() for x in t)
    out = set()
    for item, text in items:
        scores = {}
        query = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for doc, own in terms.items():
            m = 75 + 25 * sum(own.values()) * n // total
            scores[doc] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                              * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m)) for t in query if own[t])
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("shard", [1 << 15, 64])
def test_ranking_equals_plain_scoring(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    rng = random.Random(4)
    rare = [f"größe{i}x" for i in range(60)]
    texts = [f"{prose(i, rng.randint(1, 90))} {' '.join(rng.choices(rare, k=rng.randint(0, 4)))}" for i in range(700)]
    texts += [texts[3]] * 40 + odd_texts() + ["The MILL, the mill! 42 the-mill"]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    items = [(i, f"{prose(1000 + i, 12)} {rng.choice(rare)} {rng.choice(rare)}") for i in range(25)]
    items += [(50, None), (51, ""), (52, "nowhere"), (53, "THE the the 42"), (54, rare[0]), (54, rare[0])]
    found = rank_documents(spark, spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == plain_ranking(docs, items)
    assert found.count() == found.select("item_id", "rank").distinct().count()


def test_long_lists_are_only_entered_for_held_documents():
    rng = np.random.default_rng(0)
    rows = np.concatenate([np.array([5, 900]), np.arange(4000)])
    shard = ranked_search.Shard(np.full(4000, 10), rows, np.repeat([0, 1], [2, 4000]), rng.integers(1, 3, 4002),
                                np.array([9000, 1]), 4000, 40_000)
    found, scores = shard.best(np.array([0, 1]), np.array([1, 1]), 2)
    assert sorted(found) == [5, 900] and (scores > 9000).all()


def test_items_in_blocks_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "b c", "y"), (None, "a a", "z")], "doc_id long, text string, score string")
    items = spark.createDataFrame([(i, "a c") for i in range(6)], "item_id long, text string")
    whole, parts = (sorted(map(str, rank_documents(spark, docs, items, block_chars=n).collect())) for n in (1 << 25, 4))
    assert whole == parts and len(whole) == 18
    assert rank_documents(spark, docs.limit(0), items).count() == 0
    assert rank_documents(spark, docs, items.limit(0)).count() == 0
