"""Find license statements in texts by ordered signature rules.

A text's words select the rules to try: those whose keywords it holds (see ``license_rules``).  Where
findings overlap, one that lies within another counts only if it is the stronger one, so that
"GNU Lesser General Public License" isn't reported as the GPL too.  Phrases that the caller asks
for are counted wherever they stand, also inside such findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.license_rules import Rule, license_rules

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Score of a text by its strongest finding (see ``license_rules``), and of one with phrases only.
STRENGTH_SCORES, PHRASE_SCORE = (0.3, 0.7, 0.9, 1.0), 0.5

_NOT_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes.maketrans(_NOT_WORDS, b" " * len(_NOT_WORDS))
_PLACES = "array<struct<label: string, first_word: bigint, end_word: bigint, strength: int>>"


def text_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text: runs of ASCII letters and digits and all that isn't ASCII."""
    return text.lower().translate(_TO_WORDS).split()


def without_contained(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(first, end, strength, rule) of findings that don't lie within another that is stronger, or as
    strong and longer.  Of equally strong ones in the same place, the earlier rule's stays."""
    kept, reach = [], {}
    for first, end, strength, rule in sorted(found, key=lambda f: (f[0], -f[1], -f[2], f[3])):
        # All findings before this one begin no later, so those that also end no earlier contain it.
        if all(reach[level] < end for level in reach if level >= strength):
            kept.append((first, end, strength, rule))
        reach[strength] = max(reach.get(strength, 0), end)
    return kept


class _Scanner:
    """Rules and phrases ready to run on one text after another."""

    def __init__(self, rules: Sequence[Rule], phrases: Mapping[str, str]) -> None:
        self.rules = rules
        # Phrases are found where they begin, so that one may begin inside another.
        self.phrases = [(label, frozenset(phrase.encode().split()), re.compile(f"(?= {phrase} )".encode()), len(phrase.split()))
                        for phrase, label in phrases.items()]
        self.keywords = frozenset().union(*(rule.keywords for rule in rules), *(words for _, words, _, _ in self.phrases))

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        """(number of words, places of phrases, places of other findings)."""
        words = text_words(text)
        present = self.keywords.intersection(words)
        if not present:
            return len(words), [], []
        line = b" %b " % b" ".join(words)
        spots = [(match.start(), match.end(), rule.strength, number) for number, rule in enumerate(self.rules)
                 if rule.keywords <= present for match in rule.pattern.finditer(line)]
        phrases = [(match.start(), label, length) for label, needed, pattern, length in self.phrases
                   if needed <= present for match in pattern.finditer(line)]
        spots = without_contained(spots)
        # Word numbers are counted from one place to the next, so a long text is read only once.
        number, done, count = {}, 0, 0
        for place in sorted({x for spot in spots for x in spot[:2]} | {start for start, _, _ in phrases}):
            count += line.count(b" ", done, place)
            number[place], done = count, place
        return (len(words),
                [{"label": label, "first_word": number[start], "end_word": number[start] + length, "strength": None} for start, label, length in phrases],
                [{"label": self.rules[rule].label, "first_word": number[start], "end_word": number[end], "strength": strength}
                 for start, end, strength, rule in spots])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, rules: Sequence[Rule] | None = None) -> DataFrame:
    """License findings of each row: ``doc_id``, ``n_words``, ``phrases`` and ``licenses``.

    Both lists hold ``label``, the words from ``first_word`` to ``end_word`` (exclusive, from 0) and ``strength``.
    ``phrases`` has every place of the given phrases (lower-case words, with their labels); ``licenses``
    what the rules found (``license_rules`` by default).  A null text is empty, every row gives one row,
    repeated ones too, and other columns are ignored.
    """
    rules = license_rules() if rules is None else rules

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules, phrases)
        places = pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64(), "end_word": pa.int64(), "strength": pa.int32()}))
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "").cast(pa.large_binary())
            found = [scanner.scan(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], places),
                 pa.array([f[2] for f in found], places)], names=["doc_id", "n_words", "phrases", "licenses"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id bigint, n_words bigint, phrases {_PLACES}, licenses {_PLACES}")


def license_labels(scanned: DataFrame) -> DataFrame:
    """What ``scan_licenses`` found, as one flat row per text: ``n_base`` places of phrases, with the smallest
    and largest ``first_word`` and ``last_word`` they begin at (null without any), their ``base_labels``,
    all ``labels``, and a ``score`` from 0 (no sign of a license) to 1 (a license's own notice)."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.col("phrases.first_word")
    by_strength = F.array(*map(F.lit, STRENGTH_SCORES))
    scores = F.concat(F.transform("licenses", lambda found: F.element_at(by_strength, found["strength"] + 1)),
                      F.transform("phrases", lambda _: F.lit(PHRASE_SCORE)), F.array(F.lit(0.0)))
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "licenses.label")).alias("labels"), F.array_max(scores).alias("score"))


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements in every document."""
    return license_labels(scan_licenses(spark.read.parquet(f"{folder}/documents.parquet")))
