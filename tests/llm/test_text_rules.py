"""Quality rules, near-duplicates, lines and leaks against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from lineworks.llm import decontamination, near_dedup, quality_rules
from lineworks.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(names: list, alike) -> dict:
    """The root of each name after joining all pairs that are alike."""
    root = {x: x for x in names}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(names, 2):
        if find(a) != find(b) and alike(a, b):
            root[find(b)] = find(a)
    return {x: find(x) for x in names}


def test_quality_counts(documents, rows, nothing):
    expected = Counter()
    for doc, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        n = len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[doc, n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), n < 50 or 100 * len(covered) > 50 * n] += 1
    got = quality_rules.judged(documents)
    found = Counter(tuple(r) for r in got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    assert found == expected
    assert got.where("base_failed and kept").isEmpty()
    assert quality_rules.judged(nothing).isEmpty()
    passing = quality_rules.passing(documents)
    assert passing.columns == documents.columns
    assert passing.count() == got.where("kept").count()


def test_text_cannot_vouch_for_itself(spark):
    """Junk that is alone in its language goes; clean texts of a language with few texts stay."""
    pick = random.Random(6)

    def prose(letters: str, n: int) -> str:
        usual = ["".join(letters[(i * k + k) % len(letters)] for k in range(1, 4)) for i in range(12)]
        return " ".join(pick.choice(usual) if pick.random() < 0.6 else "".join(pick.choices(letters, k=6)) for _ in range(n)) + "."

    rows = [(i, "large", prose("abcdefgh", 300)) for i in range(60)] + [(100 + i, "small", prose("mnopqrst", 300)) for i in range(8)]
    junk = " ".join("".join(pick.choices("XQ#%0123", k=9)) for _ in range(300))
    rows += [(200, "alone", junk), (201, "large", junk + " X"), (202, None, junk + " Y")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert {r.doc_id for r in quality_rules.passing(docs).collect()} == {r[0] for r in rows[:-3]}


def test_unusual_text_is_rejected(spark):
    usual = [(i, " ".join(["the cat sat on the mat and then", "it ran off to the old house"][(i + k) % 2] + f" w{i}{k}" for k in range(20)), "en") for i in range(60)]
    odd = (99, " ".join(f"%%{i}##$$ QQ{i}" for i in range(60)), "en")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judged(spark.createDataFrame([*usual, odd], "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(99)


@pytest.mark.parametrize("held", [1000, 1])
def test_rare_and_unknown_languages_have_their_own_measure(spark, monkeypatch, held):
    monkeypatch.setattr(quality_rules, "LANGUAGES", held)
    pick = random.Random(6)
    common = {lang: [f"{lang}{i}" for i in range(30)] for lang in ("large", "small", "tiny")}
    langs = ["large"] * 3000 + ["small"] * 2 + ["tiny"] * 2 + [None] * 2
    texts = [" ".join(pick.choices(common[lang or "large"], k=400)) for lang in langs]
    if held > 1:
        texts[-1] = " ".join(pick.choices(common["small"], k=400))
    table = spark.createDataFrame(list(zip(range(len(langs)), texts, langs)), "doc_id long, text string, lang string")
    assert quality_rules.judged(table).where("not kept").isEmpty()
    assert quality_rules.passing(table).count() == len(langs)


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def joined_without_shuffle(spark, table) -> bool:
    """Whether a part of a union only has joins to broadcast tables, even if no table is small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        parts = table.select("*")._jdf.queryExecution().sparkPlan().children()
    finally:
        spark.conf.set(name, before)
    plans = [parts.apply(i).toString() for i in range(parts.size())]
    return any("BroadcastHashJoin" in x and "SortMergeJoin" not in x for x in plans)


def test_near_duplicates(spark, documents, rows, nothing):
    sets = [shingles(r[1]) for r in rows]
    of = groups(list(set(sets) - {frozenset()}), lambda a, b: 100 * len(a & b) >= 75 * len(a | b))
    least: dict = {}
    for row, found in zip(rows, sets):
        if found and row[0] is not None:
            least[of[found]] = min(row[0], least.get(of[found], row[0]))
    expected = Counter()
    for row, found in zip(rows, sets):
        component = least.get(of[found]) if found else row[0]
        expected[row[0], len(found), component, component == row[0]] += 1
    assert Counter(tuple(r) for r in near_dedup.near_duplicates(documents).collect()) == expected
    assert near_dedup.near_duplicates(nothing).isEmpty()
    one = near_dedup.one_of_each_group(documents)
    assert one.columns == documents.columns
    assert one.where("doc_id = 0").count() == 1
    kept = {row[0] for row in expected if row[3]}
    assert Counter((r.doc_id, r.text) for r in one.collect()) == Counter({(r[0], r[1]) for r in rows if r[0] in kept})
    assert joined_without_shuffle(spark, one)


def test_copies_around_the_similarity_limit(spark):
    """Copies with two to four changed words are similar to some of the others only."""
    pick = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        copy = list(base)
        for at in pick.sample(range(5, 115), pick.randint(2, 4)):
            copy[at] = f"new{i}"
        texts.append(" ".join(copy))
    sets = dict(enumerate(map(shingles, texts)))
    of = groups(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    least = {root: min(i for i in of if of[i] == root) for root in of.values()}
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: least[of[i]] for i in of}
    assert len(least) > 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (139, 200)]
    found = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 51)} | {(i, 100) for i in [*range(101, 140), 200]}


def test_leaks_are_all_windows_that_match(spark, documents, rows, nothing):
    long = rows[10][1].split()
    items = [long[3:25], [*long[5:30], "other"], long[2:8], rows[20][1].split()[:17], ["not", "there"] * 8, ["two"], []]
    benchmark = spark.createDataFrame([(i, " ".join(x).upper(), i) for i, x in enumerate(items)] + [(9, None, 1)], "item_id long, text string, n_words long")
    expected = set()
    for doc, text, *_ in rows:
        words = (text or "").lower().split()
        for i, item in enumerate(items):
            own = Counter(zip(*(item[k:] for k in range(5))))
            for at in range(max(1, len(words) - len(item) + 1)) if own and set(item) & set(words) else []:
                window = Counter(zip(*(words[at : at + len(item)][k:] for k in range(5))))
                if 100 * (own & window).total() >= 75 * (own | window).total():
                    expected.add((doc, i))
    got = decontamination.leaked_items(documents, benchmark)
    assert expected
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected
    assert got.groupBy("doc_id", "item_id").count().where("count > 1").isEmpty()
    assert decontamination.leaked_items(nothing, benchmark).isEmpty()
    assert decontamination.leaked_items(documents, benchmark.limit(0)).isEmpty()
    clean = decontamination.without_leaks(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()}.isdisjoint({d for d, _ in expected})


def test_leaks_whose_halves_changed_places_are_found(spark):
    item = [f"item{i}" for i in range(60)]
    around = [f"other{i}" for i in range(200)]
    texts = [around[:90] + item[30:] + item[:30] + around[90:], item[40:] + item[:20] + around, around]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = decontamination.leaked_items(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.first_word, r.distance) for r in got] == [(0, 90, 0)]
    assert got[0].similarity == pytest.approx(52 / 60)


def test_leaks_with_another_ending_are_found(spark):
    """As much of the end is replaced as the similarity allows, which changes many bits of some fingerprints."""
    pick = random.Random(4)
    items = [[f"w{pick.randrange(3000)}" for _ in range(60)] for _ in range(120)]
    texts = [" ".join([*item[:52], *(f"new{pick.randrange(3000)}" for _ in range(30))]) for item in items]
    got = decontamination.leaked_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(len(items))}


@pytest.mark.parametrize("a, b, expected", [("aabb", "aabb", 1.0), ("aaab", "abbb", 1 / 3), ("ab", "cd", 0.0)])
def test_weighted_similarity_counts_repeats(spark, a, b, expected):
    row = spark.createDataFrame([(list(a), list(b))], "a array<string>, b array<string>")
    assert row.select(decontamination._similarity("a", "b")).first()[0] == pytest.approx(expected)
