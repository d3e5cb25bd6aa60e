"""The corpus pipeline on a small made-up corpus: junk, copies, near copies and shared lines, with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river water stone the of and bridge under light mill field along wide slow".split()


def invented(rng: random.Random, words: int) -> str:
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(30)}" for _ in range(words))


def corpus(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    rows, labels = [], []
    for i in range(120):
        good = i % 4 != 0
        text = "\n".join(invented(rng, 25) for _ in range(4)) if good else " ".join([invented(rng, 1).upper() + "!!"] * 60)
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, int(good), 0))
    shared = invented(rng, 60)
    rows += [(200, rows[1][1], "en", "s1", 1), (201, rows[2][1] + "\n" + shared, None, None, 1),
             (202, invented(rng, 80) + "\n" + shared, "en", "s0", 1),
             (203, rows[3][1].replace("\n", " "), "en", "s2", 1)]  # one line, so only near dedup can tell
    return rows, labels


def test_stages(spark, scratch):
    rows, labels = corpus(random.Random(12))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([*rows, rows[5]], COLUMNS)
    steps = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        steps[name] = docs.collect()
    assert [len(rows_) > 0 for rows_ in steps.values()] == [True] * 5

    good = {i for i, quality, _ in labels if quality} | {200, 201, 202, 203}
    assert {r.doc_id for r in steps["quality classifier"]} == good
    lines = {r.doc_id: r for r in steps["line dedup"]}
    assert lines.keys() == good - {200}                      # nothing was left of the exact copy
    assert len(lines[202].text.split()) == 80  # the shared line went
    assert lines[1].text == rows[1][1] and all(r.n_chars == len(r.text) for r in lines.values())
    near = Counter(r.doc_id for r in steps["near-duplicate dedup"])
    assert near == Counter(good - {200, 203})                # one of each group, repeated rows once
    mixed = Counter(r.doc_id for r in steps["source mixing"])
    assert mixed.keys() <= near.keys() and max(mixed.values()) == 2
    packed = Counter()
    for r in steps["sequence packing"]:
        packed[r.doc_id] += r.n_words
    sizes = {r.doc_id: len(r.text.split()) for r in steps["source mixing"]}
    assert packed == Counter({i: n * sizes[i] for i, n in mixed.items()})
    texts = {(r.doc_id, r.copy): r.text for r in steps["source mixing"]}
    assert {(r.doc_id, r.copy): r.text for r in steps["sequence packing"]} == texts and len(texts) == sum(mixed.values())


def test_pieces_hold_their_part_of_the_text(spark):
    long = " \n" + "".join(f"w{i}{' ' if i % 7 else chr(10)}" for i in range(5000))
    docs = [(1, long, None, "a", 0, 1), (1, long, None, "a", 0, 2), (1, "other text", None, "a", 0, 1),
            (None, "no id", None, "b", 0, 1), (3, " ", None, "b", 0, 1), (4, None, None, "b", 0, 1)]
    rows = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(docs, COLUMNS + ", copy long"), "").collect()
    assert all(len((r.text or "").split()) == r.n_words for r in rows) and len(rows) == 10
    for copy in (1, 2):
        pieces = sorted((r.piece, r.text) for r in rows if r.doc_id == 1 and r.copy == copy and r.text != "other text")
        assert "".join(text for _, text in pieces) == long and len(pieces) == 3


def test_stages_pass_an_empty_corpus(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
