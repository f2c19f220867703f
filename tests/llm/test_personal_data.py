import hashlib
import re

from hearthlink.llm.personal_data import document_identifiers, find_identifiers
from texts import odd_texts, prose

# Made-up personal data for the test.
DATA = ["a.b@mail.example.com", "x@y", "a@b.c_d@e.f", "@a.b", "1.2.3.4.5.6.7.8", "256.1.1.1", "010.020.030.040", "4041894974608795",
        "4041 8949-7460 8795", "4041894974608796", "+1 (988) 555-2485", "+1 (988", "+49 30 1234567890123", "1.2.3", "+12.34.56.78.90 ",
        "9" * 4000, "+" + "9 " * 2000, "a@" * 3000, "a." * 3000, "0" * 16]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = []
    for rank, (kind, pattern, keep) in enumerate((
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15))):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if keep(m)]
    return ",".join(x for _, _, x in sorted(found))


def test_spans_equal_plain_search(spark, tmp_path):
    texts = odd_texts() + DATA + [f"é𝄞 {prose(i, 9)} {a} ü {b}{a}" for i, a in enumerate(DATA) for b in DATA]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_identifiers(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = base_spans(text or "")
        assert ",".join(s for s in rows[i].spans.split(",") if not s.startswith("id:")) == want, text
        assert rows[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert rows[i].n_ip == want.count("ip:") and rows[i].n_card == want.count("card:")


def test_wording_finds_unseen_identifiers(spark):
    rows = [(i, f"{prose(i, 20)} please write to user{i}@mail.example.com soon") for i in range(12)]
    rows += [(20, "You may write to AB-2219-77 or not"), (21, "made in 2019-04-05 by hand"), (22, None), (20, "the mill")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_identifiers(spark, docs).collect()
    assert len(found) == len(rows)
    assert [(r.doc_id, x.kind, x.value) for r in found for x in r.identifiers if x.kind != "email"] == [(20, "id", "AB-2219-77")]


def test_wordings_of_long_words_and_at_the_start_of_a_text(spark):
    long = "Versicherungsnummernverzeichnis Sozialversicherungsangelegenheiten"
    rows = [(i, f"{long} user{i}@mail.example.com") for i in range(8)] + [(8, f"{long} AB-2219-77, CD-3320-88")]
    found = find_identifiers(spark, spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 8").first()
    assert [x.value for x in found.identifiers] == ["AB-2219-77"]


def test_wordings_count_in_all_texts(spark):
    rows = [(i, f"{prose(i, 20)} please write to user{i}@mail.example.com soon") for i in range(12)]
    rows += [(20, "You may write to AB-2219-77 or not")] + [(i, "They write to the mill") for i in range(30, 60)]
    found = find_identifiers(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.kind for r in found for x in r.identifiers} == {"email"}


def test_empty_table(spark):
    assert find_identifiers(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
