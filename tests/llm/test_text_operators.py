"""Operators on texts, on small rows made up for the tests."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, languages, near_duplicates, pseudonyms, repeated_passages, toxicity
from strata.llm.components import connected_components
from strata.llm.words import row_ngrams, word_slices

ODD = [None, "", "   ", "!!! ???", "word", "x" * 200_000]
VOCABULARY = ["".join(random.Random(i).choices("abcdefghijklm", k=6)) for i in range(3000)]


def passage(seed, n):
    return random.Random(seed).choices(VOCABULARY, k=n)


def table(spark, texts, extra=""):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, {extra or 'other'} string")


def test_words_match_a_plain_split():
    texts = ["Hello, World  foo", "", None, "a-b", "Été x9", "foo", " end", "bar"]
    words = next(word_slices(pa.array(texts)))
    by_hash = {}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\W_]+", (text or "").lower())
        hashes = words.hashes[words.splits[i]:words.splits[i + 1]]
        assert len(own) == len(hashes)
        for word, value in zip(own, hashes, strict=True):
            assert by_hash.setdefault(word, value) == value
    assert len(set(by_hash.values())) == len(by_hash)
    assert np.diff(row_ngrams(words, 2)[1]).tolist() == [2, 0, 0, 1, 1, 1, 1, 1]


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(100, 200), (200, 300), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 100: 100, 200: 100, 300: 100}


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD)
    for group in range(8):
        base = passage(group, 120)
        for copy in range(4):
            own = list(base)
            for at in random.Random(copy).sample(range(120), copy * 2):
                own[at] = "edit%d" % at
            texts.append(" ".join(own))
        texts.append(" ".join(base))
    docs = table(spark, texts, "class_id")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(found) == len(texts)
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        if words:
            sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))}
    parent = {i: i for i in range(len(texts))}
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = {k: low if v == high else v for k, v in parent.items()}
    assert found == parent
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id = 4")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(parent.values()))


def test_links_between_copies_that_differ_from_their_original(spark):
    """Edited copies, and copies of copies: every link missing from the original's group is proposed."""
    rng = random.Random(5)
    texts = [passage(99, 150)]
    for _ in range(250):
        own = list(rng.choice(texts))
        for at in rng.sample(range(len(own) - 5), rng.randint(1, 4)):
            own[at:at + rng.choice([0, 1, 1, 3])] = [rng.choice(VOCABULARY)] * rng.choice([0, 1, 2])
        texts.append(own)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]

    def alike(a, b):
        return len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])

    group = [0 if alike(0, i) else i for i in range(len(texts))]
    wanted = {(a, b) for a, b in itertools.combinations(range(1, len(texts)), 2) if group[a] != group[b] and alike(a, b)}
    members = spark.createDataFrame([(0, i, group[i]) for i in range(1, len(texts))], "centre bigint, text_id bigint, component bigint")
    whole = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "text_id bigint, text string")
    found = {tuple(r) for r in near_duplicates._across_groups(members, whole, 5, 0.8).collect()}
    different = sum(group[a] != group[b] for a, b in itertools.combinations(range(1, len(texts)), 2))
    assert len(wanted) > 100 and wanted <= found
    assert len(found) < different / 2



def test_links_count_every_similar_text(spark, monkeypatch):
    """Edited copies of a few texts, also with groups of several blocks."""
    texts = []
    for group, copies in enumerate((2, 3, 40)):
        for copy in range(copies):
            own = passage(f"links{group}", 120)
            for at in random.Random(copy).sample(range(120), copy % 4):
                own[at] = f"edit{copy}"
            texts.append(own)
    sets = [frozenset(tuple(t[k:k + 5]) for k in range(len(t) - 4)) for t in texts]
    wanted = {i: len({b for b in sets if b != a and len(a & b) >= 0.8 * len(a | b)}) for i, a in enumerate(sets)}
    docs = table(spark, [" ".join(t) for t in texts])
    for size in (near_duplicates.BLOCK_TEXTS, 7):
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", size)
        assert {r["doc_id"]: r["links"] for r in near_duplicates.near_duplicates(docs).collect()} == wanted


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(table(spark, ["a"]).limit(0)).count() == 0


def test_toxic_words_and_their_forms_are_learned(spark):
    def text(i, toxic):
        words = passage(i, 60)
        return " ".join(words[:30] + ([f"vilestem{words[0]}", "badword"] if toxic else []) + words[30:])
    rows = [(text(i, i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    model = toxicity.fit_severity(spark.createDataFrame(rows, "text string, grade int"), levels=3)
    fresh = table(spark, [text(i, i % 2 == 0) for i in range(1000, 1100)] + ODD, "severity")
    got = [r["toxic"] for r in fresh.select("doc_id", toxicity.severity(F.col("text"), model)["toxic"].alias("toxic")).orderBy("doc_id").collect()]
    assert [x >= 0.5 for x in got] == [i % 2 == 0 for i in range(100)] + [False] * len(ODD)


def test_cumulative_link_orders_grades():
    rng = np.random.default_rng(0)
    x = rng.normal(size=2000)
    grades = np.searchsorted([-1, 0.5, 1.5], x + rng.logistic(scale=0.2, size=2000))
    weights, cuts = toxicity.fit_cumulative_link(np.arange(2000), np.zeros(2000, dtype=int), x, grades, 1, 4)
    assert weights[0] > 2 and (np.diff(cuts) > 0).all()
    assert np.allclose(cuts / weights[0], [-1, 0.5, 1.5], atol=0.15)


def test_no_labels_means_no_severity(spark):
    model = toxicity.fit_severity(spark.createDataFrame([("a b", 0)], "text string, grade int"))
    assert table(spark, ODD).where(toxicity.severity(F.col("text"), model)["toxic"] > 0.01).count() == 0


def test_alignment_matches_the_textbook_recurrence():
    rng = random.Random(4)
    for _ in range(50):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        best = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
        for i, j in itertools.product(range(1, len(item) + 1), range(1, len(text) + 1)):
            best[i][j] = max(0, best[i - 1][j - 1] + (1 if item[i - 1] == text[j - 1] else -1), best[i - 1][j] - 1, best[i][j - 1] - 1)
        assert decontamination.align(np.array(item), np.array(text))[0] == max(map(max, best))


def test_exact_and_edited_leaks_are_found(spark):
    items = [passage(f"item{i}", 40) for i in range(5)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (8, ""), (7, " ".join(items[0]))],
                                      "item_id bigint, text string")
    edited = [w if k % 8 else "changed" for k, w in enumerate(items[1])]
    texts = [" ".join(passage(i, 100)) for i in range(20)] + ODD
    texts += [" ".join(passage(50, 30) + items[0] + passage(51, 30)), " ".join(passage(52, 30) + edited)]
    docs = table(spark, texts, "item_id")
    items_found = [(r["doc_id"], r["l"]["item_id"], round(r["l"]["first_word"], -1)) for part in decontamination.benchmark_items(docs, benchmark)
                   for r in docs.select("doc_id", F.explode(decontamination.leaks(F.col("text"), part)).alias("l")).collect()]
    assert items_found == [(26, 0, 30), (27, 1, 30)]
    assert decontamination.drop_contaminated(docs, benchmark).count() == 26
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 28


def test_short_items_need_all_their_words(spark):
    short = passage("short", 6)
    benchmark = spark.createDataFrame([(0, " ".join(short)), (1, VOCABULARY[0])], "item_id bigint, text string")
    texts = [" ".join(passage(60 + i, 50) + own + passage(70 + i, 50)) for i, own in enumerate((short, short[:3], short[2:], VOCABULARY[:1]))]
    kept = decontamination.drop_contaminated(table(spark, texts), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]
    assert decontamination.drop_contaminated(table(spark, texts), benchmark.where("item_id = 1")).count() == 4


def test_repeated_passages_are_found_and_clean_texts_left_alone(spark):
    texts = [" ".join(passage(f"start{i}", 60) + passage(f"shared{i // 2}", 80) + passage(f"end{i}", 40)) for i in range(100)]
    texts += [" ".join(passage(1000 + i, 150)) for i in range(50)] + ODD
    found = repeated_passages.repeated_passages(table(spark, texts, "digest")).collect()
    assert {r["doc_id"] for r in found} == set(range(100))
    assert all(55 <= r["first_word"] and r["end_word"] <= 145 and r["first_doc_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_phrases_close_together_are_no_passage(spark):
    """Common phrases with other words between them, each phrase in several documents."""
    phrases = [passage(f"phrase{i}", 12) for i in range(6)]
    texts = [" ".join(w for k in range(6) for w in phrases[(i * k + k) % 6] + passage(f"own{i}-{k}", 5)) for i in range(40)]
    assert repeated_passages.repeated_passages(table(spark, texts)).count() == 0


def test_every_repeated_window_lies_in_a_passage_that_one_document_holds(spark):
    rng = random.Random(8)
    texts = [passage("origin", 150)]
    for _ in range(40):  # edited copies, and parts of them between other words
        own = list(rng.choice(texts))
        own[rng.randrange(len(own))] = rng.choice(VOCABULARY)
        start = rng.randrange(60)
        texts.append(passage(rng.random(), 10) + own[start:start + rng.randint(19, 90)] + passage(rng.random(), 10))
    windows = [{tuple(t[k:k + 20]) for k in range(len(t) - 19)} for t in texts]
    covered = set()
    for r in repeated_passages.repeated_passages(table(spark, [" ".join(t) for t in texts])).collect():
        own = " ".join(texts[r["doc_id"]][r["first_word"]:r["end_word"]])
        assert any(f" {own} " in f" {' '.join(t)} " for i, t in enumerate(texts) if i != r["doc_id"])
        covered |= {(r["doc_id"], k) for k in range(r["first_word"], r["end_word"] - 19)}
    assert covered == {(i, k) for i, t in enumerate(texts) for k in range(len(t) - 19)
                       if any(tuple(t[k:k + 20]) in w for j, w in enumerate(windows) if j != i)}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [("".join(rng.choice(("th", "ing", "and ", "er ", "on ") if lang == "aa" else ("ß", "sch", "ung ", "ei", "ä "))
                     for _ in range(80)), lang) for lang in ("aa", "bb") for _ in range(40)]
    return languages.learn_profiles(spark.createDataFrame(rows + [(None, "aa"), ("text", None)], "text string, lang string"))


def test_languages(spark, profiles):
    texts = ["thing and anding oner ", "schung eiä schei ung", "a", *ODD[:4], "😀 123"]
    got = [(r["f"]["lang"], r["f"]["score"]) for r in table(spark, texts, "lang").select("doc_id", languages.identify(
        F.col("text"), profiles).alias("f")).orderBy("doc_id").collect()]
    assert [lang for lang, _ in got[:2]] == ["aa", "bb"] and got[2][0] in ("aa", "bb")
    assert got[3:] == [("und", 0.0)] * 5 and all(0 <= score <= 1 for _, score in got)


def luhn(number):
    digits = [int(d) for d in number][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # Numbers, dates and addresses made up for the test.
    texts = ["card 4111 1111 1111 1111.", "4111111111111111 again", "no card 4111111111111112", "born 1984-02-29 or 02/29/1984",
             "mail Ann.b-1@example.org, ip 10.2.30.4.", "call +1 (734) 555-6564", "734-555-6564", "not an ip 300.1.1.1, not a date 2024-13-45", *ODD]
    got = [r["p"] for r in table(spark, texts, "key").select("doc_id", pseudonyms.pseudonymize(F.col("text"), "k").alias("p")).orderBy("doc_id").collect()]
    first, second = re.search(r"\d[\d ]{17}\d", got[0])[0].replace(" ", ""), got[1].split()[0]
    assert first == second != "4111111111111111" and luhn(first)
    assert got[2] == texts[2] and got[7:] == texts[7:]
    iso, slashed = re.search(r"(\d{4}-\d\d-\d\d) or (\d\d/\d\d/\d{4})", got[3]).groups()
    assert iso != "1984-02-29" and slashed == f"{iso[5:7]}/{iso[8:]}/{iso[:4]}"
    assert re.fullmatch(r"mail [A-Z][a-z]{2}\.[a-z]-\d@example\.org, ip (\d{1,3}\.){3}\d{1,3}\.", got[4]) and got[4] != texts[4]
    assert re.sub(r"\D", "", got[5])[1:] == re.sub(r"\D", "", got[6])


def test_permutation_is_one_to_one(spark):
    mixed = spark.range(600).select(pseudonyms.permute(F.col("id"), F.lit(20), F.lit(30), "k", "test").alias("p"))
    assert sorted(r["p"] for r in mixed.collect()) == list(range(600))


def test_chunks_dont_depend_on_what_stands_around_them():
    shared = " ".join(passage("moved", 20))
    texts = [" ".join(passage(f"before{i}", i)) + f" {shared} " + " ".join(passage(f"after{i}", 30 - i)) for i in range(1, 30)]
    words = next(word_slices(pa.array(texts)))
    starts, digests = repeated_passages._window_chunks(words, 20)
    inside = {int(digests[starts == words.splits[i - 1] + i][0]) for i in range(1, 30)}
    assert len(inside) == 1 and len(set(digests.tolist())) > 29


def test_a_passage_that_most_texts_share(spark):
    common = " ".join(passage("common", 30))
    texts = [f"a{i} b{i} c{i} {common} d{i} e{i}" for i in range(399)] + ["only " * 40]
    found = {(r["doc_id"], r["first_word"], r["end_word"], r["first_doc_id"]) for r in repeated_passages.repeated_passages(table(spark, texts)).collect()}
    assert found == {(i, 3, 33, 0) for i in range(399)}
    assert repeated_passages.repeated_passages(table(spark, ["a"]).limit(0)).count() == 0


def test_the_key_of_pseudonyms_stays_out_of_plans_and_is_never_a_known_one(spark):
    # Telephone numbers and dates made up for the test.
    texts = ["call +44 20 7946 0958 or +44 2079 460958", "born 1850-03-07, 07.03.1850", "1 + 1 20", None, ""]
    docs = table(spark, texts, "_key")
    assert spark.conf.get(pseudonyms.KEY_SETTING, None) is None

    def hidden():
        return [r["text"] for r in pseudonyms.hide_personal_data(docs).orderBy("doc_id").collect()]
    unset = hidden()
    spark.conf.set(pseudonyms.KEY_SETTING, "a-key-made-up")
    try:
        first, plan = hidden(), pseudonyms.hide_personal_data(docs)._jdf.queryExecution().toString()
        assert first == hidden() and "a-key-made-up" not in plan
        spark.conf.set(pseudonyms.KEY_SETTING, "unset")
        assert unset[:2] != hidden()[:2]
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)
    assert unset == hidden() and pseudonyms.hide_personal_data(docs).columns == docs.columns
    for got in (unset, first):
        phones, dates = re.findall(r"\+44 ([\d ]+\d)", got[0]), re.findall(r"[\d.-]{10}", got[1])
        assert phones[0].replace(" ", "") == phones[1].replace(" ", "") != "2079460958" and len(phones[0]) == 12
        assert dates[0] != "1850-03-07" and dates[0].split("-") == dates[1].split(".")[::-1] and "1700" <= dates[0] < "1901"
        assert got[2:] == texts[2:]
