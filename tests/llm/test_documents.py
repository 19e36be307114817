"""Filters, de-duplication and mixing of documents, against plain-Python answers on small rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilang.llm import boilerplate, linking, minhash, mixing, near_duplicates, phrases, quality, spelling, surrogates
from kilang.llm.common import words
from kilang.sources.tables import WorkTables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, size int"  # size: an extra column


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i).capitalize() + ".", "en", f"s{i % 2}", 0) for i in range(60)]
    rows += [
        (100, None, None, None, None), (101, "", "en", "s0", 0), (102, "one two", "en", "s0", 0),
        (103, "a b c d e f g h " * 30, "en", "s0", 0), (104, "### $$$ %%% " * 40 + prose(7), "en", "s1", 0),
        (105, prose(3, 4000), "en", "s1", 0), (105, prose(3, 4000), "en", "s1", 0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_counts_and_verdict(docs):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for row in docs.collect():
        text = row["text"] or ""
        own = WORD.findall(text)
        places = collections.defaultdict(list)
        for at in range(len(own) - 7):
            places[tuple(own[at : at + 8])].append(at)
        covered = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(8)}
        judged = got[row["doc_id"]]
        assert (judged["n_words"], judged["n_repeat_words"]) == (len(own), len(covered))
        assert judged["base_failed"] == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
    assert [i for i in range(60) if not got[i]["kept"]] == []
    assert not any(got[i]["kept"] for i in (100, 101, 102, 103, 104))


def test_frequent_lines_go_and_rows_stay(spark):
    rows = [(i, f"Home | Login\n{prose(i)}\n", "site") for i in range(20)] + [(20, None, "site"), (21, "Home | Login", None)]
    got = boilerplate.drop_frequent_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), max_ratio=0.5)
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert texts == {i: f"{prose(i)}\n" for i in range(20)} | {20: None, 21: "Home | Login"}


def test_near_copies_keep_their_lines(spark):
    rows = [(i, f"Home | Login\n{prose(i)}", "site") for i in range(60)]
    for i in range(60, 100):  # near copies of one page, each with two words changed
        lines = [prose(1000 + at, 20).split() for at in range(10)]
        for at in (i % 10, i // 10):
            lines[at][i % 20] = f"changed{i}"
        rows.append((i, "\n".join(["Home | Login", *map(" ".join, lines)]), "site"))
    got = boilerplate.drop_frequent_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {i: text.split("\n", 1)[1] for i, text, _ in rows}


def test_small_sites_lose_their_menu(spark):
    rows = [(i, f"Home | Login\n{prose(i)}", "four pages") for i in range(4)] + [(4, "Home | Login\nhello", "one page")]
    got = boilerplate.drop_frequent_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {i: prose(i) for i in range(4)} | {4: rows[4][1]}


def test_mix_reaches_targets(docs):
    counts = mixing.mix_counts(docs, F.size(words(F.col("text")))).collect()
    assert len(counts) == docs.select("doc_id").distinct().count()
    taken, target = collections.Counter(), {}
    for row in counts:
        taken[row["source"]] += row["size"] * row["passes"]
        target[row["source"]] = row["target"]
        assert 0 <= row["passes"] <= mixing.MAX_PASSES
    longest = max(row["size"] for row in counts)
    assert all(abs(taken[source] - target[source]) <= longest for source in target)


def groups_by_hand(rows, shingle: int, percent: int) -> set[tuple]:
    sets = {}
    for doc_id, text, *_ in rows:
        own = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(own[at : at + shingle]) for at in range(max(1, len(own) - shingle + 1))} if own else set()
    group, before = {doc_id: doc_id for doc_id in sets}, None
    links = [
        (a, b) for a in sets for b in sets
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = min(group[a], group[b])
    return {(i, len(found), group[i]) for i, found in sets.items()}


@pytest.fixture(scope="module")
def copies(docs):
    """The small rows, a group of near copies, and many texts with one passage in common."""
    rng = random.Random(5)
    rows = [tuple(r) for r in docs.collect()]
    for i in range(200, 260):  # near copies, each with a few words changed
        changed = prose(1, 120).split()
        for _ in range(rng.randint(0, 6)):
            changed[rng.randrange(120)] = "x" + str(rng.random())
        rows.append((i, " ".join(changed).upper(), "en", "s0", 0))
    rows += [(i, f"{prose(9, 40)} {prose(i, 12)}", "en", "s0", 0) for i in range(300, 340)]
    return rows


def test_near_duplicates_match_brute_force(spark, copies):
    got = near_duplicates.duplicate_groups(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == groups_by_hand(copies, 5, 75)
    assert len(got) == len(copies)


def test_near_duplicates_in_small_blocks(spark, copies, monkeypatch):
    """Shingles that many documents of a block share take a way of their own."""
    monkeypatch.setattr(near_duplicates, "RANGE_KEYS", 500)
    monkeypatch.setattr(near_duplicates, "COMMON", 4)
    got = near_duplicates.duplicate_groups(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == groups_by_hand(copies, 5, 75)


def test_large_groups_are_linked_in_rounds(spark, copies, monkeypatch):
    for name, small in (("LARGE", 2), ("TILE", 7), ("COLUMNS", 64)):
        monkeypatch.setattr(linking, name, small)
    got = near_duplicates.duplicate_groups(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == groups_by_hand(copies, 5, 75)


def test_few_pairs_move_few_sets(spark):
    keys = np.arange(40, dtype=np.uint64)
    rows = [(doc, 40, bytearray(keys.tobytes()), bytearray(linking.spread(keys))) for doc in range(30)]
    sets = spark.createDataFrame(rows, "doc bigint, n bigint, keys binary, spread binary")
    pairs = spark.createDataFrame([(3, 7), (7, 9)], "doc bigint, doc2 bigint")
    with WorkTables(spark, "test-links") as work:
        assert {tuple(row) for row in linking._links(pairs, sets, 75, work).collect()} == {(3, 7), (7, 9)}
        moved = spark.read.parquet(work.paths["compared"])
        assert {row["doc"] for row in moved.collect()} == {3, 7, 9}


def test_minhash_groups_match_brute_force(spark, copies):
    got = minhash.minhash_groups(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == groups_by_hand(copies, 2, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_rows_without_id_and_repeated_rows(spark):
    text = prose(2)
    rows = [(None, text), (4, text), (4, text), (5, text + " more"), (None, prose(3)), (None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_duplicates.keep_one_of_each(table).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[at] for at in (0, 1, 4, 5)], key=str)
    groups = {(r["doc_id"], r["component_id"], r["kept"]) for r in minhash.minhash_groups(table).collect()}
    assert groups == {(None, 4, True), (4, 4, True), (5, 4, False), (None, None, True)}


def test_minhash_estimates_similarity():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**64, 1500, np.uint64)
    a, b = minhash.signatures([keys[:1000], keys[500:]], 2000)
    assert abs((a == b).mean() - 1 / 3) < 0.04


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:at] + b[at + 1 :] == a for at in range(len(b))) and len(b) == len(a) + 1


@pytest.mark.parametrize("tile", [3, 256])
def test_spelling_variants_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(4)
    counts = collections.Counter({"weather": 400, "weathers": 30, "weathrs": 2, "aaaaaaa": 20, "aaaaaaaa": 2, "été été": 3})
    for _ in range(300):
        counts["".join(rng.choices("abé", k=rng.randint(6, 9)))] += rng.randint(1, 30)
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = spelling.variant_groups(spark.createDataFrame(rows, "word string")).collect()
    counts = {word: n for word, n in counts.items() if n >= 2 and len(word) >= 7}
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= 10 * counts[a]}
    want = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        want.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert ("weathrs", "weathers", "weather", 2, 1, 30) in want


def test_phrases_match_brute_force(spark):
    rng = random.Random(6)
    words = ["New", "york", "city", "of", "the", "a", "b", "é", "rare"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) + rng.choice([".", "\n", " , the end"]) for _ in range(500)]
    texts += ["over and\tover  and over and over!"] * 60 + ["one two three four five six"] * 100
    rows = [(text, rng.choice(["en", "fr", None])) for text in texts] + [(None, "en"), ("", None), ("x " * 5000, "de")]
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).collect()
    found, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            found.update((lang or "und", *own[at : at + k]) for k in range(1, 6) for at in range(len(own) - k + 1))
    found = {phrase: n for phrase, n in found.items() if n >= 100}
    inner = {
        (lang, *own[at : at + k]) for (lang, *own), n in found.items() for k in range(2, len(own))
        for at in range(len(own) - k + 1) if found[(lang, *own[at : at + k])] == n
    }
    want = collections.defaultdict(list)
    for (lang, *own), a in found.items():
        if len(own) > 1 and (lang, *own) not in inner:
            parts = [(found[(lang, *own[:k])], found[(lang, *own[k:])]) for k in range(1, len(own))]
            score, _, (left, right) = min((1000 * a * total[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
            want[lang].append((-score, -a, " ".join(own).encode(), left, right))
    assert {tuple(r) for r in got} == {
        (lang, at + 1, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, ranked in want.items() for at, (score, a, phrase, left, right) in enumerate(sorted(ranked))
    }


def test_surrogates_keep_format_and_coreference(spark):
    # Invented personal data.
    texts = [
        "Mr John Smith met Mrs Anna Schmidt. Mr Smith wrote to jo.smith@mail7.example.com from 10.0.255.7.", None, "", "plain",
        "Card 0826257060216530, call +1 (017) 555-7713 or JO.SMITH@MAIL7.EXAMPLE.COM",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(rows, "key").collect()}
    assert [new[i] for i in (1, 2, 3)] == texts[1:4]
    found = re.fullmatch(r"Mr (\w{4}) (\w{5}) met Mrs (\w{3}a) (\w{7})\. Mr (\w{5}) wrote to (\S+@\S+\.com) from (\S+)\.", new[0])
    assert found and found[2] == found[5] and found[2] != "Smith" and found[7] != "10.0.255.7"
    assert re.fullmatch(r"Card \d{16}, call \+1 \(\d{3}\) \d{3}-\d{4} or (\S+)", new[4])[1].lower() == found[6].lower()


def test_surrogates_are_always_found(spark):
    # Invented names and numbers.
    given = ["+14155552671", "Mr Wu", "Ms Xu", "Mr Jo", "Mr Ωω"] + [f"Mr {a}u" for a in "BCDFGHJKLMNPQRSTVYZ"]
    given += [f"{i}.{i // 2 % 10}.3.4" for i in range(10)]
    rows = spark.createDataFrame(list(enumerate(given)), "doc_id bigint, text string")
    new = [r["text"] for r in surrogates.replace_personal_data(rows, "key").collect()]
    assert len(set(new)) == len(given) and not set(new) & set(given)
    assert any(re.fullmatch(r"\+1\d{10,}", text) for text in new)


def test_surrogates_agree_after_clashes(spark):
    # Invented names and numbers. All 21 short surnames are taken, so each is drawn again.
    names = [f"{a}u" for a in "BCDFGHJKLMNPQRSTVWXYZ"]
    texts = [f"Mr John {name}, Mr {name}" for name in names] + ["+1 (415) 555-2671, +14155552671", "1234 5678 1234 5678, 1234567812345678"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    new = {r["doc_id"]: r["text"].split(", ") for r in surrogates.replace_personal_data(rows, "key").collect()}
    assert len({short for _, short in new.values()}) == len(texts)
    assert all(new[i][0].split()[2] == new[i][1].split()[1] for i in range(len(names)))
    assert all(re.sub(r"\D", "", new[i][0]) == re.sub(r"\D", "", new[i][1]) for i in (len(names), len(names) + 1))


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.keep_good(none).isEmpty() and near_duplicates.keep_one_of_each(none).isEmpty()
    assert minhash.minhash_groups(none).isEmpty() and phrases.collocations(none).isEmpty()
    assert spelling.variant_groups(spelling.text_words(none)).isEmpty()
    assert mixing.mixture(none, F.size(words(F.col("text")))).isEmpty() and boilerplate.drop_frequent_lines(none).isEmpty()
