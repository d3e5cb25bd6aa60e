"""Exact, line, near-duplicate and embedding deduplication against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from reliefmatch.llm.components import components
from reliefmatch.llm.exact_dedup import exact_duplicates
from reliefmatch.llm.line_dedup import remove_repeated_lines
from reliefmatch.llm.near_dedup import SLOTS, near_duplicates, shingles_of, signature_of
from reliefmatch.llm.vector_dedup import near_duplicate_vectors

DOCS = "doc_id long, text string"


def groups_of(ids, linked) -> dict:
    """The smallest id reachable from each id over the pairs for which ``linked`` holds."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a != b and root[a] != root[b] and linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def invented_text(rng: random.Random, words: int) -> list[str]:
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40))
            for _ in range(words)]


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(spark, keep, pick):
    texts = {1: "a", 2: "b", 3: "a", 4: None, 5: "", 6: "a ", 7: "A", 8: "a", 9: "é" * 9000, 10: "é" * 9000}
    docs = spark.createDataFrame(list(texts.items()), DOCS).repartition(5)
    rows = exact_duplicates(docs.selectExpr("*", "'x' digest", "1 run"), keep=keep, fan_in=2).collect()
    for r in rows:
        same = [i for i, t in texts.items() if (t or "") == (texts[r.doc_id] or "")]
        digest = hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (pick(same), len(same), r.doc_id == pick(same), digest)
    assert len(rows) == len(texts)


def test_exact_duplicates_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], DOCS)
    rows = sorted(exact_duplicates(docs).collect(), key=repr)
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows] == [
        (1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_lines])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []


def test_components_of_a_chain_a_star_and_repeats(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)] + [(129, 90)]
    links = spark.createDataFrame([*chain, *star, *star, (500, 500)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 90 for i in [90, *range(100, 130)]}}


def jaccard_links(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        found = (text or "").lower().split()
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    return sets, lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = {1: None, 2: "", 3: " \n", 4: "one two", 5: "ONE  two", 6: "one", 7: "two one"}
    for family in range(6):
        base = invented_text(rng, 120)
        for copy in range(12):  # from nearly equal to clearly different, around the threshold
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
            texts[100 * (family + 1) + copy] = " ".join(words)
    texts[900] = texts[100].upper()
    sets, linked = jaccard_links(texts, 3, 85)
    want = groups_of(list(texts), linked)
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), DOCS).selectExpr("*", "'k' key", "0 root"),
                           words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in texts}


def test_near_duplicates_repeated_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(2, text), (2, text), (5, text + " end"), (None, text)], DOCS)
    rows = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=repr)
    assert rows == [(2, 2, True), (2, 2, True), (5, 2, False), (None, None, True)]


def test_signatures_estimate_similarity():
    a, b = (np.arange(start, start + 600, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for start in (0, 100))
    agree = (signature_of(a) == signature_of(b)).mean()
    assert abs(agree - 500 / 700) < 0.12
    assert len(signature_of(shingles_of("one word", 5))) == SLOTS


def without_repeats(texts: dict, min_words: int) -> dict:
    """Brute force: every run of lines with words, against all runs seen before."""
    seen, out = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        full = [k for k, x in enumerate(lines) if x.split()]
        gone = set()
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                run = tuple(lines[k] for k in full[a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    gone.update(full[a:b] if run in seen else ())
                    seen.add(run)
        out[i] = None if texts[i] is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    pool = [" ".join(invented_text(rng, n)) for n in (1, 1, 2, 2, 3, 4, 5, 7)]
    texts = {1: None, 2: "", 3: "\n\n", 4: "same line of seven words in it\nsame line of seven words in it"}
    for i in range(10, 60):
        texts[i] = "\n".join(rng.choice([*pool, "", "  "]) for _ in range(rng.randrange(1, 14)))
    docs = spark.createDataFrame(list(texts.items()), DOCS).selectExpr("*", "7 line", "'x' at", "'y' lines_removed")
    rows = remove_repeated_lines(docs, min_words=6).collect()
    assert {r.doc_id: r.text for r in rows} == without_repeats(texts, 6)
    assert rows[0].asDict().keys() == {"doc_id", "text", "line", "at", "lines_removed"} and len(rows) == len(texts)


def test_long_repeated_passage_goes_and_the_first_copy_stays(spark):
    passage = "\n".join(f"line {i} of a passage" for i in range(30))
    docs = spark.createDataFrame([(1, "start\n" + passage), (2, passage + "\nend"), (2, passage + "\nend")], DOCS)
    assert sorted(r.text for r in remove_repeated_lines(docs).collect()) == ["end", "end", "start\n" + passage]


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(25, 32))
    rows = {}
    for i in range(600):  # cosines from 0.9 to 1 within a family, and exact copies
        rows[i] = (centres[i % 25] + rng.normal(size=32) * rng.choice([0.02, 0.1, 0.2])).tolist()
    rows.update({700: rows[3], 701: rows[3], 702: [2 * x for x in rows[3]], 710: None, 711: [], 712: [0.0] * 32,
                 713: [float("nan")] * 32, 714: [None] + rows[3][1:], 715: [float("inf")] + rows[3][1:], 716: [1.0, 2.0],
                 717: [1.0, 2.0], 718: [1e300 * x for x in rows[3]]})
    usable = {i: np.array(v) / max(map(abs, v)) for i, v in rows.items() if i < 710 or i == 718}
    usable = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    linked = {(a, b) for a in usable for b in usable if a != b and usable[a] @ usable[b] >= 0.95} | {(716, 717), (717, 716)}
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>").selectExpr("*", "1 key")).collect()}
    assert found.keys() == rows.keys()
    links = {i: sum((i, j) in linked for j in rows) for i in rows}
    recall = sum(r.n_links for r in found.values()) / sum(links.values())
    assert recall >= 0.97 and all(found[i].n_links <= links[i] for i in rows)
    assert {i for i in range(710, 716) if found[i].n_links or found[i].component_id != i} == set()
    want = groups_of([3, 28, 700, 701, 702, 718, 716, 717], lambda a, b: (a, b) in linked)
    assert all(found[i].component_id == want[i] for i in (700, 701, 716, 717))


def test_columns_of_any_name_stay(spark):
    line = "all rights to these nine words are reserved here"
    docs = spark.createDataFrame([(i, line, *"abcdef") for i in range(2)],
                                 "doc_id long, text string, _id string, _check string, id string, gone string, row string, own_id string")
    rows = sorted(map(tuple, remove_repeated_lines(docs).collect()))
    assert rows == [(0, line, *"abcdef", 0), (1, "", *"abcdef", 1)]


def test_a_short_common_line_goes_by_default(spark):
    line = "all rights to these nine words are reserved here"
    docs = spark.createDataFrame([(i, f"text {i}\n{line}\nof four words only") for i in range(3)], DOCS)
    assert sorted(r.text for r in remove_repeated_lines(docs).collect()) == [
        f"text 0\n{line}\nof four words only", "text 1", "text 2"]


def links_and_recall(spark, rows: dict) -> tuple[dict, float]:
    """The number of links of each vector at a cosine of 0.95, and the share of them that is found."""
    links = {i: 0 for i in rows}
    for length in {len(v) for v in rows.values()}:
        ids = [i for i, v in rows.items() if len(v) == length]
        units = np.array([rows[i] for i in ids])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        links.update(zip(ids, ((units @ units.T >= 0.95).sum(axis=1) - 1).tolist()))
    found = near_duplicate_vectors(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows) and all(r.n_links <= links[r.vec_id] for r in found)
    return links, sum(r.n_links for r in found) / sum(links.values())


def test_vectors_of_one_large_group_find_each_other(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    rows = {i: (centre + 0.15 * rng.normal(size=64) if i % 3 == 0 else rng.normal(size=64)).tolist() for i in range(1500)}
    links, recall = links_and_recall(spark, rows)
    assert min(links[i] for i in range(0, 1500, 3)) > 400 and recall >= 0.97


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(4)
    rows = {}
    for length, number in ((24, 400), (48, 300), (8, 20)):  # with pivots and, for the last, without
        centres = rng.normal(size=(number // 4, length))
        for i in range(number):
            rows[len(rows)] = (centres[i % len(centres)] + 0.1 * rng.normal(size=length)).tolist()
    links, recall = links_and_recall(spark, rows)
    assert min(links.values()) >= 1 and recall >= 0.97


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
