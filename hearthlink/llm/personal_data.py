"""Personal data in texts: known formats, and unseen identifiers that follow the same wording.

E-mail and IP addresses, card and phone numbers are the seeds.  The two words in front of an identifier are a
lexical pattern.  Patterns and identifiers form a graph that is scored in rounds: a pattern is as good as the
share of its occurrences that lead to identifiers believed so far, and an identifier is believed as far as its
patterns are.  Other strings with digits behind patterns of high confidence are reported too.  Everything is a
built-in DataFrame or SQL operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.spans import all_spans, count_kind, digest_text, matches, outside
from hearthlink.llm.storage import Store

# Each pattern matches where the plain form (in the comment) does.  Possessive repeats and look-behinds keep the
# search linear, and least lengths leave out matches that the number of digits would reject anyway.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)"  # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
         r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"  # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"  # [0-9]([\x20-]?[0-9])+
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Strings that can be identifiers of a kind not known yet: six characters or more, three digits among them.
UNSEEN = (r"(?<![\p{L}0-9_./#@+-])(?=[A-Za-z_./#-]*[0-9][A-Za-z_./#-]*[0-9][A-Za-z_./#-]*[0-9])"
          r"[A-Za-z0-9][A-Za-z0-9_./#-]{4,}[A-Za-z0-9]")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def last_words(before: Column) -> Column:
    """The last two words of a text, lower-cased; NULL if there are not two."""
    # Read backwards, so that the search starts where the words are.
    pair = F.regexp_extract(F.reverse(before), r"^\s*(\S+\s+\S+)", 1)
    return F.when(pair != "", F.regexp_replace(F.lower(F.reverse(pair)), r"\s+", " "))


def known_identifiers(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card and phone numbers, with the two words before each."""
    found = lambda pattern: matches(text, pattern, context=last_words)

    def card(x: Column) -> Column:
        digits = _digits(x["value"])
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)

    return all_spans({
        "email": found(EMAIL),
        "ip": F.filter(found(IP), lambda x: x["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(found(CARD), card),
        "phone": F.filter(found(PHONE), lambda x: F.length(_digits(x["value"])).between(10, 15))})


def _neighbours(docs: DataFrame) -> DataFrame:
    """(wording) for every two successive words of every text."""
    words = F.split(F.lower("text"), r"\s+")
    return docs.select(F.explode(F.zip_with(words, F.slice(words, 2, F.size(words)),
                                            lambda a, b: F.concat(a, F.lit(" "), b))).alias("wording"))


def _patterns(edges: DataFrame, confidence: float, support: int, rounds: int, store: Store) -> DataFrame:
    """(wording, score, led, k) of the patterns of high confidence, from ``edges(wording, value, times, seed, total)``.

    ``led`` is how many occurrences lead to identifiers, as far as these are believed.  It only grows from round to round, and
    no larger ``total`` raises it.
    """
    beliefs = edges.groupBy("value").agg(F.max("seed").alias("belief"))
    for _ in range(rounds):
        patterns = store(
            edges.join(store(beliefs, "beliefs"), "value").groupBy("wording")
            .agg(F.sum(F.col("times") * F.col("belief")).alias("led"), F.greatest(F.sum("times"), F.max("total")).alias("all"),
                 F.count_if(F.col("belief") >= confidence).alias("k"))
            .select("wording", (F.col("led") / F.col("all")).alias("score"), "led", "k")
            .where((F.col("score") >= confidence) & (F.col("k") >= support)), "patterns")
        beliefs = (edges.join(patterns, "wording", "left").groupBy("value")
                   .agg(F.greatest(F.max("seed"), F.coalesce(F.max("score"), F.lit(0.0))).alias("belief")))
    return patterns


def find_identifiers(spark: SparkSession, docs: DataFrame, confidence: float = 0.5, support: int = 5,
                     rounds: int = 3) -> DataFrame:
    """(doc_id, identifiers) for every row of ``docs(doc_id, text, ...)``; identifiers are start, kind, end, value.

    Kinds: ``email``, ``ip``, ``card``, ``phone`` and ``id`` for strings found by their wording.  A pattern needs
    ``support`` different identifiers behind it, and ``confidence`` as the share of its occurrences in all texts
    that lead to one.  A NULL or empty text has none.  Rows that repeat a doc_id are documents of their own.
    """
    store = Store(spark, "personal_data")
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = store(docs.select("doc_id", known_identifiers(F.col("text")).alias("known"),
                              matches(F.col("text"), UNSEEN, context=last_words).alias("others"))
                  .withColumn("others", outside(F.col("others"), F.col("known")))
                  .withColumn("row", F.monotonically_increasing_id()), "found")
    others = store(found.select("row", F.explode("others").alias("x"))
                   .select("row", "x.start", "x.end", "x.value", F.col("x.before").alias("wording"))
                   .where("wording is not null"), "others")
    seeds = (found.select(F.explode("known").alias("x"))
             .select(F.col("x.before").alias("wording"), "x.value", F.lit(1.0).alias("belief"))
             .where("wording is not null"))
    graph = (seeds.union(others.select("wording", "value", F.lit(0.0))).groupBy("wording", "value")
             .agg(F.count("*").alias("times"), F.max("belief").alias("seed")))
    graph = store(graph, "graph")
    # As if each wording occurred before identifiers alone: only what passes then needs its occurrences counted.  Most
    # of that is common words, which occur too often in a few of the texts already.
    likely = _patterns(graph.withColumn("total", F.lit(0)), confidence, support, rounds, store)
    few = docs.where(F.pmod(F.xxhash64("text"), F.lit(64)) == 0)
    common = (_neighbours(few).join(likely, "wording").groupBy("wording", "led").agg(F.count("*").alias("total"))
              .where(F.col("total") * confidence > F.col("led")))
    likely = store(likely.join(common, "wording", "left_anti").select("wording"), "likely")
    totals = store(_neighbours(docs).join(likely, "wording", "left_semi").groupBy("wording").agg(F.count("*").alias("total")),
                   "totals")
    patterns = _patterns(store(graph.join(totals, "wording"), "edges"), confidence, support, rounds, store)
    new = (others.join(patterns, "wording").groupBy("row")
           .agg(F.collect_list(F.struct("start", F.lit(4).alias("rank"), "end", F.lit("id").alias("kind"), "value",
                                        F.lit("").alias("before"))).alias("new")))
    return (found.select("row", "doc_id", "known").join(new, "row", "left")
            .select("doc_id", F.when(F.col("new").isNull(), F.col("known"))
                    .otherwise(F.array_sort(F.concat("known", "new"))).alias("identifiers")))


def document_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Counts and spans of the personal data in every document, with a checksum of those of known format."""
    found = find_identifiers(spark, spark.read.parquet(f"{base}/documents.parquet"))
    spans = F.col("identifiers")
    known = F.filter(spans, lambda x: x["kind"] != "id")
    return found.select("doc_id", *(count_kind(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
                        F.sha2(digest_text(known), 256).alias("base_sha256"), digest_text(spans).alias("spans"))
