from hearthlink.llm.decontamination import find_passages, word_distance
from texts import odd_texts, prose


def plain_distance(pattern, text):
    """Fewest edits to any part of text, by dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance():
    for seed in range(60):
        a, b = prose(seed, 3 + seed % 20).split(), prose(seed + 500, 40).split()
        number = {w: i for i, w in enumerate(sorted({*a, *b}))}
        assert word_distance([number[w] for w in a], [number[w] for w in b])[0] == plain_distance(a, b)


def test_passages_with_edits_are_found(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 9)), (3, "Rather SHORT item"), (5, "lone"), (4, None), (1, prose(1, 30))]
    edited = items[0][1].split()
    edited[4], edited[20] = "other", "words"
    del edited[11]
    rows = [(10, f"Ünder {prose(7, 50)} {items[0][1].upper()} end", 0), (11, " ".join(edited), 0),
            (12, prose(9, 500), 0), (13, f"{items[1][1]} x {items[1][1]}", 0),
            (14, "a rather short thing, a rather short  item or more", 0), (15, "alone lone", 0)]
    rows += [(100 + i, t, 0) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    hits = {r.doc_id: [tuple(h) for h in r.hits] for r in find_passages(docs, tests).collect()}
    start = rows[0][1].index(items[0][1].upper())
    assert hits.pop(10) == [(1, start, start + len(items[0][1]), 0)]
    assert [(h[0], h[3]) for h in hits.pop(11)] == [(1, 3)]
    assert [h[0] for h in hits.pop(13)] == [2, 2]
    assert [tuple(h) for h in hits.pop(14)] == [(3, 24, 42, 0)] and [h[0] for h in hits.pop(15)] == [5]
    assert not any(hits.values()) and len(hits) == len(rows) - 5
    blocks = find_passages(docs, tests, block=1)
    assert {r.doc_id for r in blocks.where("size(hits) > 0").collect()} == {10, 11, 13, 14, 15}
    assert find_passages(docs, tests, shortest=4).where("size(hits) > 0").count() == 3
    assert find_passages(docs, tests.limit(0)).where("size(hits) > 0").count() == 0
