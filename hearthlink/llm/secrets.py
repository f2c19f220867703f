"""Secrets in texts: known formats, and strings as random as keys are.

Candidate strings are scanned with a sliding window whose Shannon entropy follows from the counts of the one
character that enters and the one that leaves.  The bar depends on the string's character class, and an allow-list
suppresses harmless strings.  Everything is a built-in SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.spans import all_spans, count_kind, digest_text, masked, matches, outside

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

WINDOW = 20
# Runs of key characters with a digit in them, as long as the window at least.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
# Character class of a whole candidate, and bits a character that some window has to reach.  Of 20 random characters
# of the class (16, 62 and 36 different ones), 99.5% reach them; longer strings do so more often.
CLASSES = (("^[0-9a-fA-F]+$", 2.8), ("(?=.*[a-z])(?=.*[A-Z])", 3.55), ("", 3.3))
# A word (also capitalised ones run together) with a short number, or a number with a unit or time.
WORD = r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[A-Z][a-z]+){0,9}[0-9]{0,4}|[0-9]+(?:[A-Za-z]{1,2}[0-9]*Z?)?)(?![A-Za-z0-9])"
# Harmless strings: numbers, UUIDs, words and numbers joined by signs as in dates and paths, and keys made for manuals.
ALLOWED = (r"^[0-9_+/-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", 
           rf"^(?!.*(?<![A-Za-z0-9])(?!{WORD})[A-Za-z0-9])", r"(?i)example|sample|dummy|placeholder")


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits a character, of any ``window`` successive characters (NULL if fewer)."""
    chars = F.split(value, "")
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def scan(held: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            before = F.slice(held, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
            count = lambda c: F.size(F.filter(before, lambda x: x == c))
            new, old = F.get(held, i - 1), F.get(held, i - 1 - window)
            leaves = i > window
            n_old = F.when(leaves, count(old)).otherwise(F.lit(0))
            n_new = count(new) - F.when(leaves & (old == new), 1).otherwise(0)
            total = (state["total"] - weight(n_old) + weight(n_old - 1)) + weight(n_new + 1) - weight(n_new)
            return F.struct(total.alias("total"), F.when(i >= window, F.least(state["least"], total)).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(held)),
                           F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("least")), step,
                           lambda state: F.log2(F.lit(float(window))) - state["least"] / window)

    # An array of one, so that the characters are split once and not at every step.
    return F.get(F.transform(F.array(chars), scan), 0)


def find_secrets(docs: DataFrame, column: str = "secrets", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with an array of the secrets in each ``text``: start, kind, end, value.

    Kinds: ``assign`` (a named password, token or key with a value of six characters or more), ``access`` (cloud access
    keys), ``hex`` (24 hexadecimal digits or more) and ``entropy`` (random strings outside those).  A NULL or empty text
    gives an empty array.  All rows and other columns are kept; one named ``column`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = all_spans({
        "assign": F.filter(matches(text, ASSIGN), lambda x: F.length(F.regexp_extract(x["value"], ASSIGNED, 1)) >= 6),
        "access": matches(text, ACCESS), "hex": matches(text, HEX)})
    harmless = lambda x: F.greatest(*(x["value"].rlike(p) for p in allowed), F.lit(False))
    bar = lambda x: F.coalesce(*(F.when(x["value"].rlike(p), F.lit(bits)) for p, bits in CLASSES))
    random = lambda x: F.when(harmless(x), False).otherwise(window_entropy(x["value"]) >= bar(x))
    return (docs.withColumn(column, F.struct(known.alias("known"), matches(text, CANDIDATE).alias("candidates")))
            .withColumn(column, F.array_sort(F.concat(F.col(column)["known"], F.transform(
                F.filter(outside(F.col(column)["candidates"], F.col(column)["known"]), random),
                lambda x: F.struct(x["start"], F.lit(3).alias("rank"), x["end"], F.lit("entropy").alias("kind"),
                                   x["value"], x["before"]))))))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; clean texts stay as they are."""
    found = find_secrets(docs, "_secrets")
    return found.withColumn("text", masked(F.col("text"), F.col("_secrets"), mask)).drop("_secrets")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and spans of the secrets in every document, with a checksum of those of known format."""
    found = find_secrets(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    secrets = F.col("secrets")
    known = F.filter(secrets, lambda x: x["kind"] != "entropy")
    return found.select("doc_id", *(count_kind(secrets, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(digest_text(known), 256).alias("base_sha256"), digest_text(secrets).alias("spans"))
