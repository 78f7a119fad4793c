"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vectors of three letters in a row,
each shifted by its place, are multiplied into the vector of the trigram; a text's profile
is the sum of its trigrams, a language's prototype the sum of the profiles of its
documents.  A text has the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.words import text_batches
from dinerflow.tables import read_table

DIMENSIONS = 1024
LETTERS = 64  # 0 stands between words, a to z have their own vectors, other letters share the rest
GRAMS = 4096  # trigrams whose vectors are held at a time


@cache
def letter_numbers() -> np.ndarray:
    """The number of each code point's letter vector; 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if unicodedata.category(c)[0] == "L":
            low = ord(c.lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low * 40503 // 16 % (LETTERS - 27)
    return out


@cache
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


def profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(a unit profile of each text, whether it has a letter); zeros without letters."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    letters = letter_numbers()[codes]
    owner = np.repeat(np.arange(len(texts)), np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    # One gap between words, and one around each text.
    kept = (letters > 0) | np.concatenate([[True], letters[:-1] > 0])
    letters, owner = letters[kept].astype(np.int64), owner[kept]
    has_letter = np.bincount(owner, letters > 0, len(texts)) > 0
    before = np.concatenate([[0], letters[:-1]])
    grams = np.concatenate([[0], before[:-1]]) * LETTERS**2 + before * LETTERS + letters
    own, column = np.unique(grams, return_inverse=True)
    order = np.argsort(column, kind="stable")
    ends = np.searchsorted(column[order], np.arange(0, len(own) + GRAMS, GRAMS))
    v = letter_vectors()
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at, (a, b) in enumerate(zip(ends, ends[1:])):
        some = own[at * GRAMS:(at + 1) * GRAMS]
        cell = owner[order[a:b]] * len(some) + column[order[a:b]] - at * GRAMS
        counts = np.bincount(cell, minlength=len(texts) * len(some)).reshape(len(texts), len(some))
        bound = np.roll(v, 2, 1)[some // LETTERS**2] * np.roll(v, 1, 1)[some // LETTERS % LETTERS] * v[some % LETTERS]
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.where(has_letter[:, None], out / np.maximum(length, 1e-9), 0), has_letter


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their prototypes (unit vectors), and what all languages have in common."""

    languages: list[str]
    prototypes: np.ndarray
    common: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """(language of every text, cosine with its prototype cut to 0..1)."""
        found, has_letter = profiles(texts)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        found = found - self.common
        cosine = found @ self.prototypes.T / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        best = cosine.argmax(1)
        score = np.clip(cosine[np.arange(len(texts)), best], 0, 1)
        return ([self.languages[b] if h else "und" for b, h in zip(best, has_letter)],
                np.where(has_letter, score, 0).astype(float))


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, the sum of the profiles of a partition's texts."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        at = 0
        for texts in text_batches(batch["text"].to_pylist(), 256):
            found, _ = profiles(texts)
            for lang in set(langs[at:at + len(texts)]):
                sums[lang] = sums.get(lang, 0) + found[langs[at:at + len(texts)] == lang].sum(0, dtype=float)
            at += len(texts)
    if sums:
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learn a prototype for every value of `lang` from all texts that have one."""
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    tasks = max(16, rows.sparkSession.sparkContext.defaultParallelism)  # a large file may be read by one task
    sums: dict[str, np.ndarray] = {}
    for row in rows.repartition(tasks).mapInArrow(_bundles, "lang string, bundle array<double>").collect():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["bundle"])
    languages = sorted(k for k, v in sums.items() if np.linalg.norm(v) > 0)
    if not languages:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(DIMENSIONS))
    unit = np.stack([sums[k] / np.linalg.norm(sums[k]) for k in languages])
    common = unit.mean(0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    apart = unit - common
    apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)
    return LanguageModel(languages, apart.astype(np.float32), common.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred",
                      score: str = "lang_score") -> DataFrame:
    """`docs` with the predicted language and its score (0 to 1) of the whole text; these
    columns replace any of the same names.  Null texts and texts without a letter are `und`."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string, score:double>")
    def predict(text: pa.Array) -> pa.Array:
        langs, scores = [], []
        for texts in text_batches([t or "" for t in text.to_pylist()], 256):
            a, b = sent.value.predict(texts)
            langs += a
            scores += b.tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = "__language"
    # A deterministic function would be copied into filters on its result and run twice.
    return (docs.withColumn(found, predict.asNondeterministic()(F.col(text)))
            .withColumns({lang: F.col(f"{found}.lang"), score: F.col(f"{found}.score")}).drop(found))


def _size_class(text: str) -> Column:
    """Texts of about equal length share a class: it grows by one when the length doubles."""
    return F.floor(F.log2(F.length(text) + 1)).cast("int")


def resembles(found: DataFrame, told: str, score: str, lang: str = "lang", text: str = "text") -> Column:
    """Whether the `score` of a text in `found` is one that texts of a known language reach.

    The bound is half of what 999 in 1000 labelled texts of similar length reach when their
    language is told rightly (`told` equals `lang`), as short texts score lower.  It is learned
    from all labelled documents; lengths that none of them has are not bounded.
    """
    lowest = found.where(F.col(lang) == F.col(told)).groupBy(_size_class(text).alias("size")).agg(
        F.percentile_approx(score, F.lit(0.001), F.lit(10_000)).alias("score")).where("size is not null").collect()  # a row for each class
    bounds = [F.lit(v) for r in lowest for v in (r["size"], r["score"] / 2)]
    return F.col(score) >= F.coalesce(F.try_element_at(F.create_map(*bounds), _size_class(text)), F.lit(0.0)) if bounds else F.lit(True)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language.  A fifth of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = fit_languages(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model, score="score").select(
        "doc_id", "held_out", "lang_pred", "score")
