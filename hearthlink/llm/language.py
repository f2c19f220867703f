"""Language of texts by a string kernel.

A text is represented by which character n-grams occur in it, for several lengths at once (a blended spectrum).  The
kernel of two texts is the cosine of their presence sets.  A bounded sample of labelled texts supplies landmarks: a
Nyström map turns kernel values with them into features, on which one ridge regression per language is fitted.  The
regressions' sums are added up where the sample lies, so there can be any number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlink.llm.storage import Store
from hearthlink.llm.words import chunks, mix, text_bytes

SIZES = (1, 2, 3)  # lengths of the n-grams, in bytes of folded UTF-8 text
SLOTS = 1 << 12  # n-grams are hashed to so many features
SEGMENT = 2048  # bytes; longer texts are scored piece by piece

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0x20  # digits, signs and white space


def presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per segment, as long as one: which n-grams it has, as a float32 matrix scaled to length one."""
    data = _FOLD[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    keep[starts[:-1][np.diff(starts) > 0]] = True
    starts = np.concatenate([[0], np.cumsum(keep)])[starts]
    data = data[keep].astype(np.uint64)
    segment = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    out = np.zeros((len(starts) - 1, SLOTS), np.float32)
    code = np.zeros(len(data), np.uint64)
    for size in range(1, max(SIZES) + 1):
        code = code[:max(len(data) - size + 1, 0)] * np.uint64(257) + data[size - 1:] + np.uint64(1)
        inside = segment[:len(code)] == segment[size - 1:]
        if size in SIZES:
            out[segment[:len(code)][inside], (mix(code[inside]) % np.uint64(SLOTS)).astype(np.int64)] = 1
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


def _segments(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, borders of segments of about equal length within each text, and the text of each segment."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // SEGMENT), 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return data, np.append(offsets[:-1][text] + sizes[text] * within // counts[text], offsets[-1]), text


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # features x landmarks
    weights: np.ndarray  # landmarks x languages
    offset: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Output of each language's regression per text, a mean over its segments; about one for the right language."""
        data, starts, text = _segments(column)
        total = np.zeros((len(column), len(self.languages)))
        for at in range(0, len(text), 512):
            end = min(at + 512, len(text))
            borders = starts[at:end + 1]
            kernel = presence(data[borders[0]:borders[-1]], borders - borders[0]) @ self.landmarks
            np.add.at(total, text[at:end], kernel @ self.weights + self.offset)
        return total / np.bincount(text, minlength=len(column))[:, None]


def _kernel_sums(sample: DataFrame, landmarks) -> DataFrame:
    """(lang, weight, sums, squares) per task and language: the kernel values with the landmarks, summed.

    Each language weighs one in total.  ``squares``, the weighted products of kernel values, come once per task.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = landmarks.value.shape[1]
        squares, sums, weights = np.zeros((size, size)), {}, {}
        for batch in batches:
            langs, weight = np.array(batch.column("lang").to_pylist()), batch.column("weight").to_numpy()
            data, starts, text = _segments(batch.column("text"))
            for at in range(0, len(text), 512):
                end = min(at + 512, len(text))
                borders, own = starts[at:end + 1], text[at:end]
                kernel = (presence(data[borders[0]:borders[-1]], borders - borders[0]) @ landmarks.value).astype(np.float64)
                share = weight[own] / np.bincount(text, minlength=len(batch))[own]
                squares += (kernel * share[:, None]).T @ kernel
                for lang in np.unique(langs[own]).tolist():
                    mine = langs[own] == lang
                    sums[lang] = sums.get(lang, 0) + share[mine] @ kernel[mine]
                    weights[lang] = weights.get(lang, 0) + share[mine].sum()
        if sums:
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([None, *sums], pa.string()), "weight": [0.0, *weights.values()],
                "sums": pa.array([None, *sums.values()], pa.list_(pa.float64())),
                "squares": pa.array([squares.ravel(), *[None] * len(sums)], pa.list_(pa.float64()))})

    return sample.mapInArrow(add, "lang string, weight double, sums array<double>, squares array<double>")


def fit_languages(sample: DataFrame, n_landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression of each label against the rest, on ``sample(lang, text)``, of which some texts are landmarks.

    A rare language weighs as much as a common one.
    """
    spark = sample.sparkSession
    count = sample.groupBy("lang").agg((1 / F.count("*")).alias("weight"))
    sample = sample.join(count, "lang")
    # Landmarks from all languages in turn.
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text", F.lit(2)), "text"))
    chosen = sample.withColumn("turn", turn).orderBy("turn", F.xxhash64("lang"), "lang").limit(n_landmarks).select("text").collect()
    data, starts, _ = _segments(pa.array([r.text for r in chosen], pa.string()))
    landmarks = presence(data, starts)[:2 * n_landmarks].T
    shared = spark.sparkContext.broadcast(landmarks)
    size = landmarks.shape[1]
    squares, sums, weights = np.zeros((size, size)), {}, {}
    for row in _kernel_sums(sample, shared).toLocalIterator():
        if row.lang is None:
            squares += np.array(row.squares).reshape(size, size)
        else:
            sums[row.lang] = sums.get(row.lang, 0) + np.array(row.sums)
            weights[row.lang] = weights.get(row.lang, 0) + row.weight
    shared.destroy()
    languages = sorted(sums)
    by_language, weight = np.array([sums[x] for x in languages]), np.array([weights[x] for x in languages])
    total = weight.sum()
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
    useful = values > 1e-6 * values.max()
    nystrom = vectors[:, useful] / np.sqrt(values[useful])
    centre = by_language.sum(axis=0) @ nystrom / total
    spread = nystrom.T @ squares @ nystrom - total * np.outer(centre, centre)
    solved = np.linalg.solve(spread + ridge * total * np.eye(len(spread)), (by_language @ nystrom - weight[:, None] * centre).T)
    return LanguageModel(languages, landmarks, (nystrom @ solved).astype(np.float32), weight / total - centre @ solved)


def sample_passages(docs: DataFrame, per_language: int, passage: int, store: Store) -> DataFrame:
    """(lang, text): a passage of ``passage`` characters at most from up to ``per_language`` different texts of each language.

    Texts and places are picked by hash, so reruns agree.  Copies of a text count once.
    """
    at = F.xxhash64("text")
    texts = docs.select("lang", at.alias("at")).distinct()
    counts = texts.groupBy("lang").agg(F.count("*").alias("n"))
    some = texts.join(counts, "lang").where(F.pmod("at", F.lit(1 << 20)) * F.col("n") <= F.lit(2 * per_language << 20))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("at", F.lit(1 << 20)), "at"))
    # Stored, so that its size is known before the join: a small choice is sent to the texts, which then stay in place.
    some = store(some.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "at"), "chosen")
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - passage, F.lit(0)) + 1) + 1
    return (docs.withColumn("at", at).join(some, ["lang", "at"])
            .select("lang", "at", F.substring("text", start.cast("int"), F.lit(passage)).alias("text"))
            .groupBy("lang", "at").agg(F.min("text").alias("text")).select("lang", "text"))


def predict_language(docs: DataFrame, learn_from: Column, per_language: int = 400, passage: int = SEGMENT) -> DataFrame:
    """``docs(text, lang, ...)`` with lang_pred and score (0 to 1); columns of these names are replaced.

    The model is fitted on passages of up to ``passage`` characters from at most ``per_language`` different texts of each
    language, picked by hash from the rows for which ``learn_from`` holds and whose lang is not NULL.  Every
    language that occurs there is learned, and every text is then scored as a whole.  lang_pred is ``und``
    with score 0 for a text that is NULL or has no letter, or if there is nothing to learn from.  All rows and other
    columns are kept.
    """
    letters = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    known = docs.where(learn_from & F.col("lang").isNotNull() & letters)
    store = Store(docs.sparkSession, "language")
    sample = store(sample_passages(known.select(F.col("lang").cast("string").alias("lang"),
                                                F.col("text").cast("string").alias("text")), per_language, passage, store), "sample")
    if sample.isEmpty():
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(sample))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.value.scores(part.column(0)) for part in chunks([pa.RecordBatch.from_arrays([texts], ["text"])], "text")]
        scores = np.concatenate(found) if found else np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(np.array(model.value.languages)[scores.argmax(axis=1)], pa.string()),
                                           pa.array(np.clip(scores.max(axis=1), 0, 1), pa.float64())], ["lang", "score"])

    found = docs.withColumn("_found", F.when(letters, predict(F.col("text").cast("string"))))
    return found.withColumns({"lang_pred": F.coalesce("_found.lang", F.lit("und")),
                              "score": F.coalesce("_found.score", F.lit(0.0))}).drop("_found")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict_language(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")
