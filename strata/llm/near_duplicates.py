"""Near-duplicate texts: an n-gram Jaccard join over a MinHash LSH forest.

Every distinct text gets one MinHash signature per tree.  Texts whose signatures share a prefix
are neighbours in that tree's sorted trie.  The join starts with long prefixes, which hold the
closest texts, and shortens them until the chance to meet at the similarity threshold reaches the
target recall.  Candidates are then verified exactly on their sets of word n-grams.

Neighbours in a trie node are checked against the node's most central text, never all against all.
Most central is the text with the most neighbours over all its nodes: edited copies differ from each
other more than from their original, so the original shares the most prefixes.  A final pass looks,
within each node, for links between texts that are still in different groups, so no link that would
join two groups is lost.  It doesn't compare all of them: two similar texts, of which one isn't similar
to the centre, must differ from the centre in common shingles, so only texts with enough such shingles
meet.

That settles the groups.  The links of each text are then counted among all texts of its group, in
blocks that give only their counts, so the pairs are never written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.words import mix, row_ngrams, word_slices
from strata.session import materialize

NGRAM = 5
THRESHOLD = 0.8
TREES = 16
LONGEST_PREFIX = 8
TARGET_RECALL = 0.995
BLOCK_TEXTS = 128
BLOCK_GRAMS = 100_000


def prefix_lengths(threshold: float = THRESHOLD, trees: int = TREES, longest: int = LONGEST_PREFIX,
                   target_recall: float = TARGET_RECALL) -> list[int]:
    """Prefix lengths to match, longest first.  Two texts of similarity ``s`` share a prefix of
    ``k`` values in at least one tree with probability ``1 - (1 - s**k)**trees``; prefixes are
    shortened until that reaches the target at the threshold."""
    shortest = longest
    while shortest > 1 and 1 - (1 - threshold ** shortest) ** trees < target_recall:
        shortest -= 1
    return list(dict.fromkeys([longest, shortest]))


def _signatures(ngram: int, trees: int, longest: int, lengths: list[int]):
    """Arrow function: (id, text_id, text) to (id, text_id, grams, nodes): the number of distinct
    shingles and the hashed trie nodes of each tree, all of the first prefix length before those of
    the next.  Texts without words give no row."""
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 1 << 63, size=trees * longest, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_ids = batch.column("id"), batch.column("text_id")
            for words in word_slices(batch.column("text")):
                grams, splits = row_ngrams(words, ngram)
                filled = np.flatnonzero(np.diff(splits))
                if not len(filled):
                    continue
                nodes = np.empty((len(filled), len(lengths) * trees), dtype=np.uint64)
                for tree in range(trees):
                    prefix = np.full(len(filled), tree, dtype=np.uint64)
                    for depth in range(longest):
                        smallest = np.minimum.reduceat(grams * factors[tree * longest + depth], splits[filled])
                        prefix = mix(prefix * np.uint64(31) + smallest)
                        if depth + 1 in lengths:
                            nodes[:, lengths.index(depth + 1) * trees + tree] = prefix
                flat = pa.array(nodes.ravel().view(np.int64))
                offsets = pa.array(np.arange(0, nodes.size + 1, nodes.shape[1], dtype=np.int32))
                size = [len(np.unique(grams[splits[i]:splits[i + 1]])) for i in filled]
                place = pa.array(filled + words.first_row)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(place), text_ids.take(place), pa.array(size, pa.int32()), pa.ListArray.from_arrays(offsets, flat)],
                    names=["id", "text_id", "grams", "nodes"])
    return run


def _shingle_sets(column: pa.Array, ngram: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    out = []
    for words in word_slices(column):
        grams, splits = row_ngrams(words, ngram)
        out += [np.unique(grams[splits[i]:splits[i + 1]]) for i in range(words.rows)]
    return out


def _verify(ngram: int, threshold: float):
    """Arrow function: keep the pairs whose word n-gram sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                keep = []
                for left, right in zip(*(_shingle_sets(part.column(x), ngram) for x in ("text_a", "text_b")), strict=True):
                    small, large = sorted((len(left), len(right)))
                    if not small or small < threshold * large:
                        keep.append(False)
                        continue
                    common = small + large - len(np.unique(np.concatenate([left, right])))
                    keep.append(common >= threshold * (small + large - common))
                yield part.select(["a", "b"]).filter(pa.array(keep))
    return run


def _differences(ngram: int):
    """Arrow function: (a, b, text_a, text_b) to (a, b, grams, shingles): the number of shingles of
    ``a``, and the shingles that only one of both texts has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                left, right = (_shingle_sets(part.column(x), ngram) for x in ("text_a", "text_b"))
                differing = [np.setxor1d(x, y, assume_unique=True).view(np.int64) for x, y in zip(left, right, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(map(len, left), pa.int32()),
                     pa.array(differing, pa.list_(pa.int64()))], names=["a", "b", "grams", "shingles"])
    return run


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of text ids with both whole texts."""
    with_b = pairs.join(texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b")


def _verified(pairs: DataFrame, texts: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """The pairs (a, b) of text ids that are similar enough, comparing whole texts."""
    return _with_texts(pairs, texts).mapInArrow(_verify(ngram, threshold), "a bigint, b bigint")


def _across_groups(members: DataFrame, texts: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts that can be similar though their groups differ.  ``members`` has
    (centre, text_id, component): texts that share a trie node with a centre.

    Let D(x) be the shingles in which x differs from the centre.  Similar x and y differ in at most
    ``slack * (|x| + |y|)`` shingles, so D(x) and D(y) have at least half of
    ``|D(x)| + |D(y)| - slack * (|x| + |y|)`` in common.  That is above 0 unless both are similar to
    the centre, and then they are in one group.  With D(x) in order from rare to frequent, the first
    common shingle must leave room for all of them, so frequent ones at the end bring no pair.
    """
    slack = (1 - threshold) / (1 + threshold)
    differing = materialize(
        _with_texts(members.select(F.col("text_id").alias("a"), F.col("centre").alias("b")), texts)
        .mapInArrow(_differences(ngram), "a bigint, b bigint, grams int, shingles array<bigint>"), "differences")
    single = differing.select("a", "b", "grams", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    frequent = single.groupBy("b", "shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    from_last = Window.partitionBy("a", "b").orderBy(F.desc("texts"), F.desc("shingle"))
    # A partner has at most 1 / threshold times the shingles, and differs from the centre as much, but for the slack.
    least_common = F.col("size") - slack * (1 + 1 / threshold) * F.col("grams")
    placed = (single.join(frequent, ["b", "shingle"]).withColumn("room", F.row_number().over(from_last))
              .where(F.col("room") >= least_common - 1e-6)
              .join(members.select(F.col("text_id").alias("a"), F.col("centre").alias("b"), "component"), ["a", "b"]))
    placed = materialize(placed.select("a", "b", "shingle", "component", "grams", "size", "room"), "differing-shingles")
    left, right = (placed.select(F.col("b").alias("centre"), "shingle", F.col("a").alias(x),
                                 *[F.col(c).alias(f"{c}_{x}") for c in ("component", "grams", "size", "room")]) for x in "ab")
    common = (F.col("size_a") + F.col("size_b") - slack * (F.col("grams_a") + F.col("grams_b"))) / 2
    return (left.join(right, ["centre", "shingle"]).where("component_a < component_b")
            .where(F.least("room_a", "room_b") >= common - 1e-6)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _block_links(ngram: int, threshold: float):
    """Arrow function: two blocks of texts (or one, if ``low`` is ``high``) to (text_id, links): how
    many texts of the other block, or of its own, each text is similar to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
            for low, high, members in zip(batch.column("low").to_pylist(), batch.column("high").to_pylist(),
                                          batch.column("members"), strict=True):
                members = members.values
                order = np.argsort(members.field("block").to_numpy(), kind="stable")
                members = members.take(pa.array(order))
                first = int((members.field("block").to_numpy() == low).sum())
                sets = _shingle_sets(members.field("text"), ngram)
                sizes = np.array([len(s) for s in sets])
                splits = np.concatenate([[0], np.cumsum(sizes)])
                known, codes = np.unique(np.concatenate(sets), return_inverse=True)
                own, links = np.zeros(len(known), dtype=np.int64), np.zeros(len(sets), dtype=np.int64)
                for i in range(first):
                    start = i + 1 if low == high else first
                    if start == len(sets):
                        break
                    mine = codes[splits[i]:splits[i + 1]]
                    own[mine] = 1
                    common = np.add.reduceat(own[codes[splits[start]:]], splits[start:-1] - splits[start])
                    own[mine] = 0
                    alike = common >= threshold * (sizes[i] + sizes[start:] - common)
                    links[i] += alike.sum()
                    links[start:] += alike
                ids.append(members.field("text_id").to_numpy())
                counts.append(links)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts))], names=["text_id", "links"])
    return run


def _links_within(groups: DataFrame, sizes: DataFrame, texts: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """(text_id, links): how many other texts of its group each text is similar to.  ``groups`` has
    (text_id, component), and ``sizes`` has (text_id, grams).  The work grows with the square of a
    group's distinct texts, as the number of links does, and is dealt out by pairs of blocks."""
    sized = groups.join(sizes, "text_id")
    blocks = sized.groupBy("component").agg(
        F.count("*").alias("texts"),
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    placed = groups.join(blocks, "component")
    pairs = placed.where("texts = 2").select("text_id", F.lit(1).cast("bigint").alias("links"))
    dealt = (placed.where("texts > 2").withColumn("block", F.pmod(F.xxhash64("text_id", F.lit(1)), "blocks").cast("int"))
             .join(texts, "text_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("block", "text_id", "text")).alias("members")))
    counted = dealt.select("low", "high", "members").mapInArrow(_block_links(ngram, threshold), "text_id bigint, links bigint")
    return pairs.union(counted.groupBy("text_id").agg(F.sum("links").alias("links")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = NGRAM,
                    threshold: float = THRESHOLD, trees: int = TREES, longest: int = LONGEST_PREFIX,
                    target_recall: float = TARGET_RECALL, count_links: bool = True) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``threshold`` between their sets
    of ``ngram``-word shingles.  Returns one row per input row:

    * ``id_col`` as given, and ``text_id``, a 64-bit hash equal for equal texts (null for null);
    * ``group_id``: the smallest text hash in the group (null for a text without words);
    * ``class_id``: the smallest id in the group (null if all its ids are null);
    * ``links``: the number of distinct other texts in the group that reach the threshold with this
      one (left out without ``count_links``, which saves comparing all texts of a group).

    Texts with fewer words than ``ngram`` have one shingle of all their words.  Equal texts always
    share a class.  A text that is null or has no word has no shingle, so it is linked with
    nothing and forms a class of its own per row id.  Repeated rows stay; other columns of
    ``docs`` are ignored; an empty input gives no rows.
    """
    lengths = prefix_lengths(threshold, trees, longest, target_recall)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_id")).withColumn(
        "text_id", F.when(F.col("text").isNotNull(), F.col("text_id")))
    signed = materialize(rows.where("text is not null").mapInArrow(
        _signatures(ngram, trees, longest, lengths), f"id {docs.schema[id_col].dataType.simpleString()}, text_id bigint, "
        "grams int, nodes array<bigint>"), "signatures")
    nodes = (signed.groupBy("text_id").agg(F.min("id").alias("id"), F.first("grams").alias("grams"), F.first("nodes").alias("nodes"))
             .select("id", "text_id", "grams", F.posexplode("nodes").alias("place", "node")))
    several = nodes.groupBy("place", "node").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = materialize(nodes.join(several, ["place", "node"]), "trie-nodes")
    neighbours = shared.groupBy("text_id").agg(F.sum("texts").alias("neighbours"))
    centres = (shared.join(neighbours, "text_id").groupBy("place", "node")
               .agg(F.max(F.struct("neighbours", "text_id", "grams")).alias("centre")))

    def alike(left: str, right: str) -> Column:
        """Whether two numbers of shingles allow the similarity."""
        return F.least(left, right) >= threshold * F.greatest(left, right)

    one_id = rows.groupBy("text_id").agg(F.min("id").alias("id"))
    wanted = shared.select("text_id").distinct().join(one_id, "text_id")
    texts = materialize(
        rows.join(wanted.select("text_id", F.col("id").alias("kept_id")), "text_id")
        .where(F.col("id").eqNullSafe(F.col("kept_id"))).select("text_id", "text").dropDuplicates(["text_id"]),
        "candidate-texts")

    tried = materialize(
        shared.join(centres, ["place", "node"]).where(F.col("text_id") != F.col("centre.text_id"))
        .where(alike("grams", "centre.grams")).select(F.least("text_id", "centre.text_id").alias("a"),
                                                      F.greatest("text_id", "centre.text_id").alias("b")).distinct(), "tried")
    links = materialize(_verified(tried, texts, ngram, threshold), "links")
    groups = connected_components(links)
    # Trie nodes whose texts are still in different groups: look for links across these groups.
    placed = (shared.where(F.col("place") >= trees * (len(lengths) - 1))
              .join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
              .select("place", "node", "text_id", F.coalesce("component", "text_id").alias("component")))
    mixed = placed.groupBy("place", "node").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").join(centres, ["place", "node"]).select("place", "node", F.col("centre.text_id").alias("centre"))
    members = materialize(placed.join(mixed, ["place", "node"]).where("text_id <> centre")
                          .select("centre", "text_id", "component").distinct(), "open-nodes")
    across = materialize(_across_groups(members, texts, ngram, threshold).join(tried, ["a", "b"], "left_anti"), "across")
    more = _verified(across, texts, ngram, threshold)
    links = materialize(links.union(more), "all-links")
    groups = connected_components(links)

    worded = signed.select("text_id").distinct().withColumn("has_words", F.lit(True))
    members = (one_id.join(worded, "text_id", "left").join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
               .withColumn("component", F.coalesce("component", "text_id")))
    members = materialize(members, "members")
    class_ids = members.groupBy("component").agg(F.min("id").alias("class_id"))
    texts_to_class = members.join(class_ids, "component").select(
        "text_id", "class_id", "has_words", F.when(F.col("has_words"), F.col("component")).alias("group_id"))
    if count_links:
        sizes = shared.groupBy("text_id").agg(F.first("grams").alias("grams"))
        counted = materialize(_links_within(groups.withColumnRenamed("node", "text_id"), sizes, texts, ngram, threshold), "link-counts")
        texts_to_class = texts_to_class.join(counted, "text_id", "left")
    return rows.select("id", "text_id").join(texts_to_class, "text_id", "left").select(
        F.col("id").alias(id_col), "text_id", "group_id",
        F.when(F.col("has_words"), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        *[F.coalesce("links", F.lit(0)).alias("links")] * count_links)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id (then the
    smallest text hash); of that row's exact repeats one stays.  Rows whose text is null or has no
    word all stay.  The columns are those of ``docs``."""
    found = near_duplicates(docs, id_col, text_col, count_links=False, **settings).where("group_id is not null") \
        .select(F.col(id_col).alias("__id"), F.col("text_id").alias("__text_id"), F.col("group_id").alias("__group_id"))
    several = found.groupBy("__group_id").agg(
        F.count("*").alias("__rows"), F.min(F.struct("__id", "__text_id")).alias("__kept")).where("__rows > 1")
    hit = materialize(found.distinct().join(several, "__group_id").withColumn(
        "__stays", F.struct("__id", "__text_id").eqNullSafe(F.col("__kept"))).drop("__kept", "__rows"), "repeated")
    same = docs[id_col].eqNullSafe(hit["__id"]) & (F.xxhash64(docs[text_col]) == hit["__text_id"])
    alone = docs.join(hit, same, "left_anti")
    kept = docs.join(hit.where("__stays"), same).dropDuplicates(["__group_id"]).select(*[docs[c] for c in docs.columns])
    return alone.union(kept)


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Every document with the id of its near-duplicate group and its number of verified links."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "links")
