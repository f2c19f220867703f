import random

from hearthlink.llm.similarity_join import distinct_documents, similar_documents
from texts import odd_texts, prose


def shingle_set(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)})
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if both and 100 * both >= 80 * either:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, (doc_id, _) in zip(group, rows):
        smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), smallest[g]) for g, s, (doc_id, _) in zip(group, sets, rows))


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = odd_texts() + odd_texts()
    for seed in range(25):
        base = prose(seed, rng.randint(3, 90)).split(" ")
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):  # copies with a few changed words, some near the threshold
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy))
    for seed in range(100, 130):  # one text holds the other and 10 to 25% more
        base = prose(seed, rng.randint(40, 120))
        texts += [base, f"{base} {prose(seed + 100, len(base.split()) * rng.randint(10, 25) // 100)}"]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n long, set_id string")
    assert sorted(map(tuple, similar_documents(spark, docs).collect())) == expected(rows)


def test_empty_table(spark):
    assert similar_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_each_group_stays(spark):
    text, other = prose(1, 60), prose(2, 60)
    rows = [(5, text, 1), (3, text + " more", 2), (9, other, 3), (9, other, 3), (9, prose(3, 60), 4), (None, text, 5),
            (7, None, 6), (8, None, 7), (2, "", 8), (4, text, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(distinct_documents(spark, docs.where("doc_id is not null")).collect(), key=str)
    assert got == sorted([r for r in docs.collect() if r.component_id in (2, 3, 4, 6, 7, 8)][:2]
                         + [r for r in docs.collect() if r.component_id in (4, 6, 7, 8)], key=str)
    assert distinct_documents(spark, docs).count() == 6
