"""Find benchmark items inside training documents, edited copies included.

Rare word trigrams of the items are the seeds: a seed shared by a document and an item marks a
place to look at, and a Smith-Waterman alignment of the item with the passage around it gives the
score.  What is rare follows from the word frequencies of the whole corpus, not from how often a
seed itself occurs, so a benchmark passage that leaked into very many documents stays a seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import ngrams, word_slices

SEED_WORDS = 3
RARE = 1e-8
LEAST_SEEDS = 0.25
MIN_SHARE = 0.5
MIN_WORDS = 25
LEAST_WORDS = 8
BLOCK_ITEMS = 20_000
LEAKS = "array<struct<item_id:bigint,score:double,words:int,first_word:int,last_word:int>>"


@dataclass(frozen=True)
class Items:
    """A bounded block of benchmark items: their ids and word hashes, and the seeds in order with
    the item and position each comes from."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray


def _known_words(known: np.ndarray):
    """Arrow function: counts of the known words in a text column; the total has ``word`` null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(known), dtype=np.int64), 0
        likely = np.zeros(1 << 16, dtype=bool)
        likely[known >> np.uint64(48)] = True
        for batch in batches:
            for words in word_slices(batch.column(0)):
                terms = words.hashes[likely[words.hashes >> np.uint64(48)]]
                place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                counts += np.bincount(place[known[place] == terms], minlength=len(known))
                total += len(words.hashes)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*known[seen].view(np.int64).tolist(), None], pa.int64()), pa.array([*counts[seen].tolist(), total])],
            names=["word", "n"])
    return run


def benchmark_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> Iterator[Items]:
    """The items of ``benchmark`` (item_id, text) in blocks of about ``BLOCK_ITEMS``, each with
    its seeds.  Items of the same text count as one, with the smallest id; items without a word
    are left out.  A seed's words together are expected less often than ``RARE`` per word of the
    corpus; at least the rarest quarter of an item's trigrams are seeds.  An item shorter than a
    trigram is one seed as a whole.  If all words of an item together aren't rare, documents hold them
    by chance; such an item can't be told from ordinary text and has no seeds."""
    texts = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    blocks = max(1, -(-texts.count() // BLOCK_ITEMS))
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        ids, words = [], []
        for part in word_slices(rows.column("text").combine_chunks()) if len(rows) else ():
            for i in np.flatnonzero(np.diff(part.splits)):
                ids.append(rows.column("item_id")[part.first_row + int(i)].as_py())
                words.append(part.hashes[part.splits[i]:part.splits[i + 1]])
        if not words:
            continue
        known = np.unique(np.concatenate(words))
        counted = docs.select(text_col).mapInArrow(_known_words(known), "word bigint, n bigint") \
            .groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        total = max(pc.sum(counted.filter(pc.is_null(counted["word"]))["n"]).as_py() or 0, 1)
        counted = counted.filter(pc.is_valid(counted["word"]))
        share = np.full(len(known), 1 / total)
        share[np.searchsorted(known, counted["word"].to_numpy().view(np.uint64))] = counted["n"].to_numpy() / total
        seeds, seed_item, seed_place = [], [], []
        for item, own in enumerate(words):
            size = min(SEED_WORDS, len(own))
            grams = ngrams(own, size)
            rate = np.log(share[np.searchsorted(known, own)])
            if rate.sum() > np.log(RARE):
                continue
            rate = sum(rate[k:k + len(grams)] for k in range(size))
            least = np.sort(rate)[int(np.ceil(LEAST_SEEDS * len(rate))) - 1]
            picked = np.flatnonzero(rate <= max(least, np.log(RARE)))
            seeds.append(grams[picked])
            seed_item.append(np.full(len(picked), item))
            seed_place.append(picked)
        if not seeds:
            continue
        seeds = np.concatenate(seeds)
        order = np.argsort(seeds, kind="stable")
        yield Items(np.array(ids), words, seeds[order], np.concatenate(seed_item)[order], np.concatenate(seed_place)[order])


def _best_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """(score, end in the passage) of the best local alignment; a match gives 1, a mismatch or a
    gap costs 1."""
    place = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        fresh = np.maximum(row - 1, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(fresh + place) - place  # gaps within the passage
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman over words: (score, start, end) of the part of the passage that fits best."""
    score, end = _best_end(item, passage)
    back, start = _best_end(item[::-1], passage[:end][::-1])
    return score, end - start if back else end, end


def _seeded(hashes: np.ndarray, items: Items, likely: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(item, from, to): passages of one text that share seeds with an item."""
    hits = []
    for size in range(1, SEED_WORDS + 1):
        grams = ngrams(hashes, size)
        at = np.flatnonzero(likely[size][grams >> np.uint64(48)])
        low, high = np.searchsorted(items.seeds, grams[at]), np.searchsorted(items.seeds, grams[at], side="right")
        many = high - low
        entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        hits.append(np.stack([items.seed_item[entry], np.repeat(at, many) - items.seed_place[entry]]))
    item, start = np.concatenate(hits, axis=1)
    order = np.lexsort((start, item))
    item, start = item[order], start[order]
    begin = 0
    for i in range(1, len(item) + 1):
        if i == len(item) or item[i] != item[begin] or start[i] - start[i - 1] > len(items.words[item[begin]]):
            length = len(items.words[item[begin]])
            slack = length // 4 + 2
            yield int(item[begin]), max(int(start[begin]) - slack, 0), int(start[i - 1]) + length + slack
            begin = i


def leaks(text: Column, items: Items) -> Column:
    """The benchmark items found in each text, by id: the alignment ``score`` as a share of the
    item's ``words``, and the text's first and last word of the best passage.

    An item counts as found if the score is at least ``MIN_SHARE`` of its words, or ``MIN_WORDS``
    words of a longer one, and at least ``LEAST_WORDS``, or all words of an item that has fewer.  Null or empty texts hold none."""
    likely = np.zeros((SEED_WORDS + 1, 1 << 16), dtype=bool)
    lengths = np.array([len(w) for w in items.words])
    needed = np.maximum(np.minimum(MIN_SHARE * lengths, MIN_WORDS), np.minimum(lengths, LEAST_WORDS))
    for size in range(1, SEED_WORDS + 1):
        of_size = np.minimum(lengths, SEED_WORDS)[items.seed_item] == size
        likely[size][items.seeds[of_size] >> np.uint64(48)] = True

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for words in word_slices(texts):
            grams = [np.empty(0, dtype=np.uint64), *(ngrams(words.hashes, n) for n in range(1, SEED_WORDS + 1))]
            hit = np.concatenate([np.flatnonzero(likely[n][grams[n] >> np.uint64(48)]) for n in range(1, SEED_WORDS + 1)
                                  if likely[n].any()])
            maybe = set((np.searchsorted(words.splits, np.unique(hit), side="right") - 1).tolist())
            for i in range(words.rows):
                found = {}
                hashes = words.hashes[words.splits[i]:words.splits[i + 1]]
                for item, start, end in _seeded(hashes, items, likely) if i in maybe else ():
                    score, first, last = align(items.words[item], hashes[start:end])
                    if score >= needed[item] and score > found.get(item, (0,))[0]:
                        found[item] = score, start + first, start + last - 1
                out.append([{"item_id": items.ids[item], "score": score / lengths[item], "words": lengths[item],
                             "first_word": first, "last_word": last} for item, (score, first, last) in found.items()])
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("words", pa.int32()),
                                                 ("first_word", pa.int32()), ("last_word", pa.int32())])))
    return find(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.  Same columns; rows with a null
    text stay, and an empty benchmark removes nothing."""
    kept = docs
    for items in benchmark_items(docs, benchmark, text_col):
        kept = kept.where(F.size(leaks(F.col(text_col), items)) == 0)
    return kept


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, score and passage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = None
    for items in benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")):
        part = docs.select("doc_id", F.inline(leaks(F.col("text"), items)))
        found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame(
        [], "doc_id bigint, item_id bigint, score double, words int, first_word int, last_word int")
