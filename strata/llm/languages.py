"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs.  A letter trigram is the product of its letters'
vectors, each rotated by its position; a text is the sum of its trigrams, and a language the sum of
its training texts.  A text gets the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
ALPHABET = 256
SLICE_CHARS = 1 << 18
UNKNOWN = "und"

_letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), size=(ALPHABET, DIMENSIONS))
# The vectors of a trigram's first, second and third letter.
_BY_PLACE = [np.roll(_letters, 2 - place, axis=1) for place in range(3)]


@cache
def _letter_slots() -> np.ndarray:
    """For each character its letter's slot, 0 for anything but a letter; slot 1 is the word
    boundary."""
    return np.array([2 + code * 31 % (ALPHABET - 2) if chr(code).isalpha() else 0 for code in range(sys.maxunicode + 1)],
                    dtype=np.uint8)


def _characters(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, slots, splits) for slices of lower-cased texts.  Runs of other characters
    become one boundary, and each text starts and ends with one; a text without letters is empty."""
    texts = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    row = 0
    while row < len(texts):
        base = ends[row - 1] if row else 0
        stop = min(max(int(np.searchsorted(ends, base + SLICE_CHARS, side="right")), row + 1), len(texts))
        codes = np.frombuffer("".join(texts.slice(row, stop - row).to_pylist()).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        slots = _letter_slots()[codes]
        owner = np.repeat(np.arange(stop - row), lengths[row:stop])
        letter = slots > 0
        new_text = np.ones(len(slots), dtype=bool)
        new_text[1:] = owner[1:] != owner[:-1]
        keep = letter.copy()
        keep[1:] |= letter[:-1] & ~new_text[1:]  # the first other character after a letter
        slots, owner = np.where(letter, slots, 1)[keep], owner[keep]
        yield row, slots, np.searchsorted(owner, np.arange(stop - row + 1))
        row = stop


def profile(slots: np.ndarray) -> np.ndarray:
    """The summed trigram vectors of one text."""
    padded = np.concatenate([[1], slots, [1]] if slots[-1] != 1 else [[1], slots]).astype(np.int64)
    if len(padded) < 3:
        padded = np.concatenate([padded, [1]])
    keys = (padded[:-2] * ALPHABET + padded[1:-1]) * ALPHABET + padded[2:]
    keys, counts = np.unique(keys, return_counts=True)
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for start in range(0, len(keys), 4096):
        part = keys[start:start + 4096]
        vectors = _BY_PLACE[0][part >> 16] * _BY_PLACE[1][part >> 8 & 255] * _BY_PLACE[2][part & 255]
        total += counts[start:start + 4096].astype(np.float32) @ vectors.astype(np.float32)
    return total


@dataclass(frozen=True)
class LanguageProfiles:
    names: list[str]
    vectors: np.ndarray  # one row of length 1 per language


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: (lang, text) to one summed profile per language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column("lang")
        for row, slots, splits in _characters(batch.column("text")):
            for i in np.flatnonzero(np.diff(splits)):
                own = profile(slots[splits[i]:splits[i + 1]]).astype(np.float64)
                name = names[row + int(i)].as_py()
                sums[name] = sums.get(name, 0) + own / max(np.linalg.norm(own), 1e-9)
    for name, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)], names=["lang", "place", "value"])


def learn_profiles(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """One profile per language from all rows with a text and a language.  Each text counts alike,
    however long.  Every task sends one vector per language, and those are summed by Spark."""
    rows = texts.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    summed = rows.mapInArrow(_bundles, "lang string, place int, value double").groupBy("lang", "place") \
        .agg(F.sum(F.round("value", 6).cast("decimal(28,6)")).cast("double").alias("value")).toPandas()
    names = sorted(summed["lang"].unique())
    vectors = np.zeros((len(names), DIMENSIONS))
    vectors[[names.index(x) for x in summed["lang"]], summed["place"]] = summed["value"]
    return LanguageProfiles(names, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify(text: Column, profiles: LanguageProfiles) -> Column:
    """struct(lang, score): the nearest language and its cosine, not below 0.  A text that is null
    or has no letter, and any text when no language was learned, is ``und`` with score 0.  Ties go
    to the name that sorts first."""
    @F.arrow_udf("struct<lang:string,score:double>")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for row, slots, splits in _characters(texts) if profiles.names else ():
            for i in np.flatnonzero(np.diff(splits)):
                own = profile(slots[splits[i]:splits[i + 1]])
                cosines = profiles.vectors @ own / max(float(np.linalg.norm(own)), 1e-9)
                best = int(cosines.argmax())
                names[row + i], scores[row + i] = profiles.names[best], min(max(float(cosines[best]), 0.0), 1.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])
    return nearest(text)


def languages_of_documents(spark, folder: str) -> DataFrame:
    """The language of every document.  A third of the documents, by a hash of their id, is held
    out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", identify(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
