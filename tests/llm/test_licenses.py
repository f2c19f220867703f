import re

from hearthlink.llm.licenses import STEMS, document_licenses, find_licenses, license_rules
from texts import odd_texts, prose

NOTICES = ["Released under the MIT License", "mit\nlicense, MIT-License", "Licensed under the Apache License, Version 2.0",
           "GNU General Public License", "submit license", "the MIT Licenses", "ümit license", "general public license general public license",
           "MİT License", "Apache  \t License Mit License"]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hits = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
            for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    places = [i for i, _ in hits]
    return (len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits})))


def test_phrases_equal_plain_search(spark, tmp_path):
    texts = odd_texts() + NOTICES + [f"{a}. {prose(i, 30)} {b} {a}! {b}" for i, a in enumerate(NOTICES) for b in NOTICES]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text or ""), text
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_better_rules_suppress_what_they_hold(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
        "This work is licensed under the GNU General Public License, version 9.": {"gpl"},
        "SPDX-License-Identifier: Apache-2.0": {"apache-2.0"}, "Licensed under CC BY-NC 4.0": {"cc-by-nc-4.0"},
        "under a Creative Commons Attribution-ShareAlike 3.0 license": {"cc-by-sa-3.0"},
        "GNU Lesser General Public License v2.1 and the BSD 3-Clause license": {"lgpl-2.1", "bsd-3-clause"},
        "Copyright by the authors. All rights reserved.": {"proprietary"}, "The driver has a license to drive": set()}
    docs = spark.createDataFrame([(t, "x") for t in cases], "text string, detections string")
    found = {r.text: {x.label for x in r.licenses.detections} for r in find_licenses(docs).collect()}
    assert found == cases


def test_every_rule_passes_the_first_filter():
    for keyword, pattern, label, _ in license_rules():
        example = re.sub(r"\(\?=.*?\)", " ", pattern)
        while "(" in example:  # the first choice of each group, and nothing for optional ones
            example = re.sub(r"\(\?:([^()|]*)[^()]*\)(\?)?", lambda m: "" if m[2] else m[1], example)
        example = re.sub(r"\[(.)[^\]]*\]", r"\1", re.sub(r".\?", "", example))
        assert re.search(pattern, example) and keyword in example and re.search(STEMS, example), (label, pattern, example)
    assert len(license_rules()) > 300


def test_many_notices_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Apache License, Version 2.0; " * 5000)], "doc_id long, text string")
    found = find_licenses(docs).first().licenses
    assert found.n_words == 25_000 and len(found.detections) == 5000 and found.phrases[0].last == 24_995
    assert find_licenses(docs.limit(0)).count() == 0
