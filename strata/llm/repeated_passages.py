"""Passages that repeat word for word across documents.

Texts are cut into chunks where their own words say so: a gear hash rolls over the words, and a chunk
ends where that hash is smallest among the next few places.  What stands before a passage doesn't
move the chunks inside it, so a passage that was copied elsewhere keeps them, and each window of
``least_words`` words holds at least one whole chunk.  Chunks are compared by digest.  Only windows
whose chunk stands in several documents are compared as a whole.  Each equal window gives one other
document to compare with, word by word from there on, so what is reported stands in that document
as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.words import Words, mix, ngrams, spans, word_slices
from strata.session import materialize

LEAST_WORDS = 20
#: The gear hash moves up by so many bits with each word, so it forgets a word after 64 / 13 steps.
GEAR_SHIFT = 13
GEAR_WORDS = -(-64 // GEAR_SHIFT)
#: A document's texts are told apart by the bits of a word's place above these.
PLACE_BITS = 40
#: A digest is very frequent if it has more than one in so many rows; so there are never more of them.
HOT_KEYS = 500


def gear_hashes(hashes: np.ndarray) -> np.ndarray:
    """The rolling hash over the ``GEAR_WORDS`` words from each place on."""
    count, rolled = len(hashes) - GEAR_WORDS + 1, mix(hashes)
    total = np.zeros(max(count, 0), dtype=np.uint64)
    for k in range(GEAR_WORDS if count > 0 else 0):
        total = (total << np.uint64(GEAR_SHIFT)) + rolled[k:k + count]
    return total


def _smallest_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """Where the first smallest of ``reach`` values from each place on stands."""
    places, done = np.arange(len(values)), 1
    while done < reach:
        step = min(done, reach - done)
        left, right = places[:-step], places[step:]
        places, done = np.where(values[right] < values[left], right, left), done + step
    return places


def _window_chunks(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, digests): where the windows of ``least`` words begin that lie within one row, and the
    digest of the first chunk inside each."""
    row_end = np.repeat(words.splits[1:], np.diff(words.splits))
    starts = np.flatnonzero(np.arange(len(row_end)) + least <= row_end)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    # Half of the window's hashes are left for the first cut, and half for the next.
    cuts = _smallest_ahead(gear_hashes(words.hashes), (least - GEAR_WORDS + 1) // 2)
    begins = cuts[starts]
    return starts, spans(words.hashes, begins, cuts[begins + 1] + GEAR_WORDS)


def _lists(values: np.ndarray, starts: np.ndarray, splits: np.ndarray) -> pa.Array:
    """One list for each row of the values that begin in it."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, splits).astype(np.int32)), pa.array(values))


def _chunks(least: int):
    """Arrow function: (doc_id, part, text) to each row's chunk digests, repeats in a row left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text")):
                starts, seeds = _window_chunks(words, least)
                row = np.searchsorted(words.splits, starts, side="right")
                order = np.lexsort((seeds, row))
                seeds, row, starts = seeds[order], row[order], starts[order]
                fresh = np.ones(len(seeds), dtype=bool)
                fresh[1:] = (seeds[1:] != seeds[:-1]) | (row[1:] != row[:-1])
                offsets = np.searchsorted(row[fresh], np.arange(1, words.rows + 2)).astype(np.int32)
                own = batch.slice(words.first_row, words.rows)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("part"),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(seeds[fresh].view(np.int64)))],
                    names=["doc_id", "part", "chunks"])
    return run


def _windows(least: int):
    """Arrow function: (doc_id, part, text, chunks) to the windows that have one of the chunks: their
    digests and first words.  The text stays with them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text")):
                own = batch.slice(words.first_row, words.rows)
                starts, seeds = _window_chunks(words, least)
                borders = np.searchsorted(starts, words.splits)
                kept = np.zeros(len(starts), dtype=bool)
                for row, wanted in enumerate(own.column("chunks")):
                    part = slice(borders[row], borders[row + 1])
                    kept[part] = np.isin(seeds[part], wanted.values.to_numpy().view(np.uint64))
                starts = starts[kept]
                digests = ngrams(words.hashes, least)[starts].view(np.int64)
                row = np.searchsorted(words.splits, starts, side="right") - 1
                firsts = (starts - words.splits[row]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(x) for x in ("doc_id", "part", "text")), _lists(digests, starts, words.splits),
                     _lists(firsts, starts, words.splits)], names=["doc_id", "part", "text", "digests", "firsts"])
    return run


def _word_lists(column: pa.Array) -> list[np.ndarray]:
    return [words.hashes[words.splits[i]:words.splits[i + 1]] for words in word_slices(column) for i in range(words.rows)]


def _common_runs(least: int):
    """Arrow function: two texts and the shifts between them to all runs of at least so many words
    that both have at one of these shifts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows, firsts, ends = [], [], []
                texts = (_word_lists(part.column(x)) for x in ("text", "other_text"))
                for row, (own, other, shifts) in enumerate(zip(*texts, part.column("shifts").to_pylist(), strict=True)):
                    for shift in shifts:
                        begin, end = max(0, -shift), min(len(own), len(other) - shift)
                        same = np.zeros(end - begin + 2, dtype=np.int8)
                        same[1:-1] = own[begin:end] == other[begin + shift:end + shift]
                        turns = np.flatnonzero(np.diff(same)).reshape(-1, 2) + begin
                        turns = turns[turns[:, 1] - turns[:, 0] >= least]
                        rows += [row] * len(turns)
                        firsts += turns[:, 0].tolist()
                        ends += turns[:, 1].tolist()
                place = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(x).take(place) for x in ("doc_id", "part", "other_doc_id")),
                     pa.array(firsts, pa.int32()), pa.array(ends, pa.int32())],
                    names=["doc_id", "part", "other_doc_id", "first_word", "end_word"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """Every passage that also stands in another document: ``doc_id``, its words from
    ``first_word`` up to ``end_word`` (exclusive), and ``first_doc_id``, the smaller id of this
    document and the other one that holds the whole passage.

    A passage has ``least_words`` words or more, all equal and in the same order in both documents,
    and goes on for as long as they agree.  Every run of ``least_words`` words that stands in another
    document lies in a passage.  Passages may overlap where different documents hold them; one that
    lies within another is left out.  Repeats within one document, or in rows of one id, don't
    count.  Rows with a null id or text are left out, and an empty input gives no rows.
    """
    if least_words < GEAR_WORDS + 1:
        raise ValueError(f"passages must have {GEAR_WORDS + 1} words or more")
    row = ["doc_id", "part"]
    rows = _with_parts(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).dropna())
    cut = materialize(rows.mapInArrow(_chunks(least_words), "doc_id bigint, part int, chunks array<bigint>"), "chunks")
    common = _with_holders(cut.select(*row, F.explode("chunks").alias("chunk")), "chunk", "part")
    hit = common.groupBy(*row).agg(F.collect_set("chunk").alias("chunks"))
    seen = materialize(
        rows.join(hit, row).dropDuplicates(row).mapInArrow(
            _windows(least_words), "doc_id bigint, part int, text string, digests array<bigint>, firsts array<int>")
        .where(F.size("digests") > 0), "windows", "zstd")
    # One number holds a text's part and the word, so that the many windows stay small.
    place = (F.col("part").cast("bigint") * (1 << PLACE_BITS)).alias("part")
    windows = seen.select("doc_id", place, F.inline(F.arrays_zip("digests", "firsts"))).select(
        "doc_id", (F.col("part") + F.col("firsts")).alias("place"), "digests")
    held = _with_holders(windows, "digests", "place")
    other = F.when(F.col("low.doc_id") < F.col("doc_id"), F.col("low")).otherwise(F.col("high"))

    def part_of(place: str) -> Column:
        return F.shiftright(place, PLACE_BITS).cast("int")

    word = (1 << PLACE_BITS) - 1
    pairs = materialize(
        held.withColumn("other", other)
        .groupBy("doc_id", part_of("place").alias("part"), F.col("other.doc_id").alias("other_doc_id"), part_of("other.place").alias("other_part"))
        .agg(F.collect_set((F.col("other.place").bitwiseAND(word) - F.col("place").bitwiseAND(word)).cast("int")).alias("shifts")), "pairs")
    texts = seen.select(*row, "text")
    others = texts.select(F.col("doc_id").alias("other_doc_id"), F.col("part").alias("other_part"), F.col("text").alias("other_text"))
    runs = materialize(
        pairs.join(texts, row).join(others, ["other_doc_id", "other_part"])
        .mapInArrow(_common_runs(least_words), "doc_id bigint, part int, other_doc_id bigint, first_word int, end_word int"), "runs")
    before = Window.partitionBy(*row).orderBy("first_word", F.desc("end_word"), "other_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("reached", F.max("end_word").over(before)).where("reached is null or reached < end_word") \
        .select("doc_id", "first_word", "end_word", F.least("doc_id", "other_doc_id").alias("first_doc_id")).distinct()


def _with_holders(rows: DataFrame, key: str, place: str) -> DataFrame:
    """Rows whose ``key`` stands in several documents, with the ``low``-est and ``high``-est (doc_id, ``place``) that have it.

    Rows are shuffled once, for finding the holders and for the join.  Very frequent keys would fill one
    task; their rows stay where they are, and their holders, two per key, are sent to them.
    """
    def holders(some: DataFrame) -> DataFrame:
        holder = F.struct("doc_id", place)
        return some.groupBy(key).agg(F.min(holder).alias("low"), F.max(holder).alias("high")).where("low.doc_id < high.doc_id")

    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.call_function("approx_top_k", F.col(key), F.lit(HOT_KEYS), F.lit(16 * HOT_KEYS)).alias("top")).first()
    hot = [top["item"] for top in found["top"] or [] if top["count"] * HOT_KEYS > found["rows"]]
    # Spark reuses a shuffle only for exactly the same rows, so the checks for nulls that joins add are made here.
    known = rows.where(" AND ".join(f"{column} IS NOT NULL" for column in rows.columns))
    rest = (known.where(~F.col(key).isin(hot)) if hot else known).repartition(key)
    joined = rest.join(holders(rest), key)
    if hot:
        frequent = rows.where(F.col(key).isin(hot))
        joined = joined.unionByName(frequent.join(F.broadcast(holders(frequent)), key))
    return joined


def _with_parts(rows: DataFrame) -> DataFrame:
    """Rows with a ``part`` that tells different texts of one doc_id apart; it is 0 where an id occurs once."""
    again = rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    digest = F.xxhash64("text").alias("digest")
    parts = rows.select("doc_id", digest).join(again, "doc_id").distinct() \
        .withColumn("part", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))
    # Stored first, so that Spark knows that it is small and leaves the texts where they are.
    return rows.withColumn("digest", digest).join(materialize(parts, "parts"), ["doc_id", "digest"], "left") \
        .select("doc_id", F.coalesce("part", F.lit(0)).alias("part"), "text")


def repeated_passages_of_documents(spark, folder: str) -> DataFrame:
    """Every passage of the documents that repeats across documents."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
