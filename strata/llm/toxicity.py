"""Toxicity severity from sparse word features with a cumulative-link (proportional odds) model.

One weight vector is shared by all ordered thresholds: P(grade > k) = sigmoid(w.x - cut_k).  The
features are the words and word beginnings that differ most between the grades, so that inflected
and compound forms of an insult count as well.  Their statistics are computed by Spark, and the
small model is fitted on the Spark driver from a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, word_slices
from strata.session import materialize

MAX_LABELLED = 20_000
MAX_FEATURES = 2_000
MIN_ASSOCIATION = 30.0
BEGINNINGS = (4, 5, 6)
SEVERITY = "struct<expected:double,grade:int,toxic:double>"


@dataclass(frozen=True)
class SeverityModel:
    """Weights by word hash (sorted) and one cut per threshold between neighbouring grades."""

    words: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, signal: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row and threshold k."""
        return 1 / (1 + np.exp(-np.clip(signal[:, None] - self.cuts[None, :], -50, 50)))


def _row_features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of the chosen words in each row; the value is log2(1 + count)."""
    likely = np.zeros(1 << 16, dtype=bool)
    likely[chosen >> np.uint64(48)] = True
    keys = [np.empty(0, dtype=np.int64)]
    for terms in (words.hashes, *words.beginnings):
        at = np.flatnonzero(likely[terms >> np.uint64(48)])
        place = np.minimum(np.searchsorted(chosen, terms[at]), len(chosen) - 1)
        hit = chosen[place] == terms[at]
        keys.append((np.searchsorted(words.splits, at[hit], side="right") - 1) * len(chosen) + place[hit])
    key, count = np.unique(np.concatenate(keys), return_counts=True)
    return key // len(chosen), key % len(chosen), np.log2(1 + count)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, flag, rows): in how many rows of each kind a word or beginning occurs, summed per
    slice."""
    for batch in batches:
        flagged = batch.column("grade").to_numpy(zero_copy_only=False) > 0
        for words in word_slices(batch.column("text"), BEGINNINGS):
            row = np.repeat(np.arange(words.rows), np.diff(words.splits))
            flags = flagged[words.first_row:words.first_row + words.rows][row]
            for terms in (words.hashes, *words.beginnings):
                order = np.lexsort((row, terms))
                term, at = terms[order], row[order]
                new = np.ones(len(term), dtype=bool)
                new[1:] = (term[1:] != term[:-1]) | (at[1:] != at[:-1])
                new &= term != 0
                for flag in (False, True):
                    word, count = np.unique(term[new & (flags[order] == flag)], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(word.view(np.int64)), pa.array(np.full(len(word), flag)), pa.array(count)],
                        names=["word", "flag", "rows"])


def _features(chosen: np.ndarray):
    """Arrow function: (grade, text) to (grade, features, values), one row per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text"), BEGINNINGS):
                row, feature, value = _row_features(words, chosen)
                offsets = pa.array(np.searchsorted(row, np.arange(words.rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("grade").slice(words.first_row, words.rows),
                     pa.ListArray.from_arrays(offsets, pa.array(feature.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(value))], names=["grade", "features", "values"])
    return run


def fit_cumulative_link(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray,
                        features: int, levels: int, penalty: float = 1e-4, steps: int = 800) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered cuts that maximize the penalized likelihood, by full-batch Adam.  The
    gaps between cuts are exponentials of free numbers, which keeps the cuts in order."""
    n, cuts_n = len(grades), levels - 1
    share = np.array([(grades > k).mean() for k in range(cuts_n)]).clip(1e-4, 1 - 1e-4)
    start = -np.log(share / (1 - share))
    theta = np.concatenate([np.zeros(features), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, gaps = theta[:features], np.exp(theta[features + 1:])
        cuts = theta[features] + np.concatenate([[0.0], np.cumsum(gaps)])
        signal = np.bincount(row, weights=weights[feature] * value, minlength=n)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        below = 1 / (1 + np.exp(np.clip(signal[:, None] - edges[None, :], -40, 40)))  # P(grade < k)
        pick = np.arange(n)
        high, low = below[pick, grades + 1], below[pick, grades]
        chance = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / chance, low * (1 - low) / chance
        by_signal = (d_high - d_low) / n
        by_cut = np.array([(-d_high[grades == k].sum() + d_low[grades == k + 1].sum()) / n for k in range(cuts_n)])
        gradient = np.concatenate([
            np.bincount(feature, weights=by_signal[row] * value, minlength=features) + penalty * weights,
            [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        theta = theta - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    cuts = theta[features] + np.concatenate([[0.0], np.cumsum(np.exp(theta[features + 1:]))])
    return theta[:features], cuts


def fit_severity(labelled: DataFrame, text_col: str = "text", grade_col: str = "grade", levels: int | None = None,
                 max_labelled: int = MAX_LABELLED, max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fit a severity model on rows with a text and a grade from 0 (harmless) upwards.

    Of more than ``max_labelled`` rows about so many are used, picked by a hash of their text.  A feature is a
    word or beginning whose occurrence differs between harmless and graded rows with a log-likelihood ratio of
    at least ``MIN_ASSOCIATION``; the strongest ``max_features`` are kept.  With ``levels`` above
    the number of grades seen (for example binary labels), positive rows are spread over the upper
    grades by how many of their words are typical of positive rows.  Rows with a null text or
    grade are ignored.  Without rows of two grades every text gets severity 0.
    """
    labelled = labelled.where(F.col(grade_col).isNotNull())
    share = min(1.0, max_labelled / max(labelled.count(), 1))
    sample = materialize(
        labelled.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).dropna()
        .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000), "labelled-sample")
    totals = {r["flag"]: r["n"] for r in sample.groupBy((F.col("grade") > 0).alias("flag")).agg(F.count("*").alias("n")).collect()}
    nothing = SeverityModel(np.empty(0, dtype=np.uint64), np.empty(0), np.full(max((levels or 2) - 1, 1), 50.0))
    if len(totals) < 2:
        return nothing
    counts = (sample.mapInArrow(_word_counts, "word bigint, flag boolean, rows bigint").groupBy("word")
              .agg(F.sum(F.when(F.col("flag"), F.col("rows")).otherwise(0)).alias("graded"),
                   F.sum(F.when(F.col("flag"), 0).otherwise(F.col("rows"))).alias("harmless")))
    total = float(totals[True] + totals[False])

    def part(seen: Column, rows: Column, of: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (rows * of))).otherwise(0.0)

    rows = F.col("graded") + F.col("harmless")
    missing = total - rows
    ratio = 2 * (part(F.col("graded"), rows, totals[True]) + part(F.col("harmless"), rows, totals[False])
                 + part(totals[True] - F.col("graded"), missing, totals[True])
                 + part(totals[False] - F.col("harmless"), missing, totals[False]))
    typical = F.col("graded") * totals[False] > F.col("harmless") * totals[True]
    chosen = counts.select("word", typical.alias("typical"), ratio.alias("ratio")).where(F.col("ratio") >= MIN_ASSOCIATION) \
        .orderBy(F.desc("ratio"), "word").limit(max_features).toPandas()
    if chosen.empty:
        return nothing
    words = chosen["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, is_typical = words[order], chosen["typical"].to_numpy()[order]
    rows_seen = sample.mapInArrow(_features(words), "grade int, features array<int>, values array<double>").toArrow()
    grades = rows_seen.column("grade").to_numpy().astype(np.int64)
    features = rows_seen.column("features").combine_chunks()
    row = np.repeat(np.arange(len(grades)), features.value_lengths().to_numpy())
    feature = features.flatten().to_numpy().astype(np.int64)
    value = rows_seen.column("values").combine_chunks().flatten().to_numpy()
    if levels and grades.max() + 1 < levels and grades.max() == 1:
        amount = np.bincount(row, weights=value * is_typical[feature], minlength=len(grades))
        graded = grades > 0
        limits = np.quantile(amount[graded], np.linspace(0, 1, levels)[1:-1])
        grades = np.where(graded, 1 + np.searchsorted(limits, amount, side="left"), 0)
    weights, cuts = fit_cumulative_link(row, feature, value, grades, len(words), int(grades.max()) + 1)
    return SeverityModel(words, weights, cuts)


def severity(text: Column, model: SeverityModel) -> Column:
    """Severity of each text: ``expected`` grade, most probable ``grade`` and the probability
    ``toxic`` of any grade above 0.  A null or empty text has no feature."""
    @F.arrow_udf(SEVERITY)
    def score(texts: pa.Array) -> pa.Array:
        signal = np.zeros(len(texts))
        for words in word_slices(texts, BEGINNINGS if len(model.words) else ()):
            if not len(model.words):
                break
            row, feature, value = _row_features(words, model.words)
            signal[words.first_row:words.first_row + words.rows] = np.bincount(
                row, weights=model.weights[feature] * value, minlength=words.rows)
        above = model.above(signal)
        chances = -np.diff(np.concatenate([np.ones((len(signal), 1)), above, np.zeros((len(signal), 1))], axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(chances.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0].copy())],
            names=["expected", "grade", "toxic"])
    return score(text)


def toxicity_model(docs: DataFrame, labels: DataFrame, levels: int = 4) -> SeverityModel:
    """A severity model from documents and their binary ``toxic`` labels.  A document with several
    labels counts as toxic if one of them says so.  The ``MAX_LABELLED`` labels with the smallest
    id hash are used; being so few, they are sent to the documents, whose texts stay in place."""
    graded = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("grade")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    return fit_severity(docs.select("doc_id", "text").join(F.broadcast(graded), "doc_id"), levels=levels)


def toxicity_of_documents(spark, folder: str) -> DataFrame:
    """Expected severity, most probable grade and toxicity flag of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", severity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", F.col("s.expected").alias("severity"), F.col("s.grade").alias("grade"),
                         F.col("s.toxic").alias("toxic_chance"), (F.col("s.toxic") >= 0.5).alias("toxic"))
