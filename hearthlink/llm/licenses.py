"""License notices in texts, by ordered signature rules.

A text becomes a sequence of words first, so that line breaks and punctuation do not matter.  Each rule has a regular
expression over words, a keyword without which it is not tried, and a priority.  A detection that lies within one of an
equal or better rule is dropped, so "GNU General Public License, version 3" counts as that version alone.  Everything is a
built-in SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.spans import let, matches, running

# What separates words: all ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Licenses of one version or without versions: label, keyword, and name in lower-case words.
EXACT = (
    ("0bsd", "bsd", "(?:zero clause bsd|0bsd|bsd (?:0|zero) clause)"),
    ("afl-2.1", "academic", "academic free license (?:version |v ?)?2 1"),
    ("afl-3.0", "academic", "academic free license (?:version |v ?)?3(?: 0)?"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license (?:version |v ?)?3(?: 0)?"),
    ("apache-1.1", "apache", "apache (?:software )?license (?:version |v ?)?1 1"),
    ("apache-2.0", "apache", "apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?(?: license)?"),
    ("apsl-2.0", "apple", "apple public source license (?:version |v ?)?2(?: 0)?"),
    ("artistic-1.0", "artistic", "artistic license (?:version |v ?)?1(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic license (?:version |v ?)?2(?: 0)?"),
    ("beerware", "beer", "(?:the )?beer ?ware license"),
    ("bsd-2-clause", "bsd", "(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd)(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd)(?: license)?"),
    ("bsl-1.0", "boost", "boost software license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("busl-1.1", "business", "business source license(?: (?:version |v ?)?1 1)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative", "creative commons (?:cc0|zero|public domain dedication)"),
    ("cddl-1.0", "cddl", "cddl (?:version |v ?)?1 0"),
    ("cddl-1.1", "cddl", "cddl (?:version |v ?)?1 1"),
    ("cecill-2.1", "cecill", "cecill (?:free software license )?(?:version |v ?)?2 1"),
    ("cpal-1.0", "attribution", "common public attribution license"),
    ("cpl-1.0", "common", "common public license"),
    ("ecl-2.0", "educational", "educational community license"),
    ("epl-1.0", "eclipse", "eclipse public license (?:version |v ?)?1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license (?:version |v ?)?2(?: 0)?"),
    ("eupl-1.1", "european", "european union public licen[cs]e (?:version |v ?)?1 1"),
    ("eupl-1.2", "european", "european union public licen[cs]e (?:version |v ?)?1 2"),
    ("gfdl-1.2", "documentation", "(?:gnu )?free documentation license (?:version |v ?)?1 2"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation license (?:version |v ?)?1 3"),
    ("gpl-1.0", "general", "(?:gnu )?general public license (?:version |v ?)?1(?: 0)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public license (?:version |v ?)?2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public license (?:version |v ?)?3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("isc", " isc ", "isc license"),
    ("json", "json", "json license"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license (?:version |v ?)?2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license (?:version |v ?)?3(?: 0)?"),
    ("lgpl-2.0", "library", "(?:gnu )?library general public license"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version |v ?)?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?"),
    ("lppl-1.3c", "latex", "latex project public license"),
    ("mit", " mit ", "(?:mit|mit x11|mit expat) license"),
    ("mit-0", " mit ", "mit (?:no attribution|0) license"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license (?:version |v ?)?2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("ncsa", "illinois", "(?:university of )?illinois(?: ncsa)? open source license"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license"),
    ("odc-by-1.0", "attribution", "open data commons attribution license"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: (?:version |v ?)?1 1)?"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "open software", "open software license(?: (?:version |v ?)?3(?: 0)?)?"),
    ("php-3.01", " php ", "php license(?: (?:version |v ?)?3 01)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf-2.0", "python", "python software foundation license(?: (?:version |v ?)?2)?"),
    ("rpl-1.5", "reciprocal", "reciprocal public license"),
    ("ruby", "ruby", "ruby license"),
    ("sspl-1.0", "server side", "server side public license"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("vim", " vim ", "vim license"),
    ("w3c", "w3c", "w3c (?:software )?(?:notice and )?license"),
    ("wtfpl", "wtfpl", "wtfpl(?: (?:version |v ?)?2)?"),
    ("x11", " x11 ", "x11 license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", "zope public license"),
)
# Creative Commons licenses: their elements in words.
COMMONS = (
    ("cc-by", "by", "attribution"), ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"), ("cc-by-nd", "by nd", "attribution no ?deriv(?:atives|s)"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:atives|s)"),
)
# Families whose version is not told: label, keyword, name.
FAMILIES = (
    ("agpl", "affero", "(?:gnu )?affero general public license"), ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", "apache (?:software )?license"), ("artistic", "artistic", "artistic license"),
    ("bsd", "bsd", "bsd(?: style)? license"), ("cddl", "cddl", "cddl"), ("cecill", "cecill", "cecill license"),
    ("cddl", "distribution", "common development and distribution license"),
    ("creative-commons", "creative", "creative commons license"), ("epl", "eclipse", "eclipse public license"),
    ("gfdl", "documentation", "(?:gnu )?free documentation license"),
    ("gpl", "general", "(?:gnu )?general public license"), ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"), ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("mpl", "mozilla", "mozilla public license"), ("proprietary", "reserved", "all rights reserved"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
)
GRANT = ("(?:licensed|released|distributed|published|available|provided|covered|governed) (?:under|by|with) "
         "(?:the )?(?:terms (?:and conditions )?of )?(?:the )?")
# No rule matches a text without one of these.
STEMS = r"(?i)licen[cs]e|gpl|cc0|creative commons| cc by|cddl|cecill|bsd|wtfpl|apache|public domain|rights reserved|permission notice"
CONFIDENCE = (1.0, 0.95, 0.85, 0.7)  # by priority


def license_rules() -> list[tuple[str, str, str, int]]:
    """(keyword, expression, label, priority) of every rule, best first.

    Identifiers come first, then grants ("licensed under ...") of a known version, then its name alone, then families.
    """
    exact = list(EXACT)
    for label, short, long in COMMONS:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ").replace(" 0", "(?: 0)?")
            exact.append((f"{label}-{version}", f"cc {short} ", f"cc {short} (?:version |v ?)?{number}"))
            exact.append((f"{label}-{version}", "creative", f"creative commons {long} (?:license )?(?:version |v ?)?{number}"))
    families = [*FAMILIES, *((label, f"cc {short} ", f"cc {short}") for label, short, _ in COMMONS),
                *((label, "creative", f"creative commons {long}") for label, _, long in COMMONS)]
    identifiers = sorted({label for label, _, _ in exact + families} - {"proprietary", "public-domain"})
    rules = [("spdx", f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}(?: only| or later)?", label, 0)
             for label in identifiers]
    rules += [(keyword, GRANT + name, label, 1) for label, keyword, name in exact]
    rules += [(keyword, name, label, 2) for label, keyword, name in exact]
    rules += [(keyword, f"(?:{GRANT})?{name}", label, 3) for label, keyword, name in families]
    return [(keyword, f" {name}(?= )", label, priority) for keyword, name, label, priority in rules]


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def _phrase(words: Column, phrase: str, label: str) -> Column:
    """How often a phrase stands in the words, and where it starts first and last."""
    def place(parts: Column) -> Column:
        behind = _spaces(F.get(parts, F.size(parts) - 1))
        return F.struct(F.lit(label).alias("label"), (F.size(parts) - 1).cast("bigint").alias("places"),
                        _spaces(F.get(parts, F.lit(0))).alias("first"),
                        (_spaces(words) - 1 - behind - phrase.count(" ")).alias("last"))
    return let(F.split(words, f"(?i) {phrase}(?= )", -1), place)


def _detections(words: Column, rules: list[tuple[str, str, str, int]]) -> Column:
    """Matches of all rules but those within a match of an equal or better rule; positions count words."""
    table = F.array(*(F.struct(F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"), F.lit(label).alias("label"),
                               F.lit(priority).alias("priority")) for keyword, pattern, label, priority in rules))

    def tried(text: Column) -> Column:
        return F.array_sort(F.flatten(F.transform(
            F.filter(table, lambda rule: F.contains(text, rule["keyword"])),
            lambda rule: F.transform(matches(text, rule["pattern"], _spaces), lambda x: F.struct(
                x["start"].alias("start"), (-x["end"]).alias("before"), rule["priority"].alias("priority"),
                rule["label"].alias("label"))))))

    def keep(found: Column) -> Column:
        # By start, and longer ones first: whatever holds a detection stands before it.
        ends = lambda p: F.transform(found, lambda x: F.when(x["priority"] <= p, -x["before"]).otherwise(F.lit(0).cast("bigint")))
        reach = [running(F.concat(F.array(F.lit(0).cast("bigint")), ends(p)), F.greatest) for p in range(len(CONFIDENCE))]
        checked = F.zip_with(F.slice(F.arrays_zip(*(x.alias(f"p{p}") for p, x in enumerate(reach))), 1, F.size(found)), found,
                             lambda end, x: F.when(
            F.get(F.array(*(end[f"p{p}"] for p in range(len(reach)))), x["priority"]) < -x["before"],
            F.struct(x["label"].alias("label"), x["start"].alias("start"), (-x["before"]).alias("end"),
                     F.get(F.array(*map(F.lit, CONFIDENCE)), x["priority"]).alias("confidence"))))
        return F.filter(checked, lambda x: x.isNotNull())

    lower = F.translate(words, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return let(let(lower, tried), lambda found: F.when(F.size(found) > 0, let(found, keep)))


def find_licenses(docs: DataFrame, column: str = "licenses") -> DataFrame:
    """``docs`` with a struct of the license notices in each ``text``: n_words, phrases and detections.

    ``phrases`` has an entry for each of ``PHRASES`` that occurs: label, places (how many), first and last (where it starts).
    ``detections`` has label, start, end (exclusive) and confidence of every notice that a rule recognises.  Positions
    count words from 0; words are runs of letters, digits and characters beyond ASCII.  A NULL or empty text has
    no words and empty arrays.  All rows and other columns are kept; one named ``column`` is replaced.
    """
    words = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(" ")), BETWEEN, " ")
    held = docs.withColumn(column, words)
    words = F.col(column)
    found = F.filter(F.array(*(_phrase(words, *x) for x in PHRASES)), lambda x: x["places"] > 0)
    hits = _detections(words, license_rules())
    named, sure = F.rlike(words, F.lit("(?i) license ")), F.rlike(words, F.lit(STEMS))
    return held.withColumn(column, F.struct(
        (_spaces(words) - 1).alias("n_words"),
        F.when(named, found).otherwise(F.array().cast("array<struct<label: string, places: bigint, first: bigint, last: bigint>>"))
        .alias("phrases"),
        F.coalesce(F.when(sure, hits), F.array().cast(
            "array<struct<label: string, start: bigint, end: bigint, confidence: double>>")).alias("detections")))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices of every document: how many, where, and which licenses they name."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs).select("doc_id", "licenses.*")
    labels = lambda *arrays: F.array_join(F.array_sort(F.array_distinct(F.concat(*arrays))), ",")
    phrases, detections = F.col("phrases.label"), F.col("detections.label")
    sure = F.array_max(F.concat(F.col("detections.confidence"), F.transform("phrases", lambda x: F.lit(0.7))))
    return found.select(
        "doc_id", "n_words", F.aggregate("phrases", F.lit(0).cast("bigint"), lambda n, x: n + x["places"]).alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.last").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(phrases, detections).alias("labels"),
        F.coalesce(sure, F.lit(0.0)).alias("score"))
