"""Language, quality, likelihood, page text, mixing and packing on small made-up rows."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefmatch.llm.html_text import extract_main_text, main_text
from reliefmatch.llm.language import identify_languages, train_language_model
from reliefmatch.llm.likelihood import (END, PIECE, SYMBOLS, StateModel, _starting_sample, expected_counts,
                                        log10_likelihood, model_from_counts, score_texts)
from reliefmatch.llm.mixing import balanced_copies, proportional_targets
from reliefmatch.llm.packing import pack_documents
from reliefmatch.llm.quality import score_quality, train_quality_model
from reliefmatch.llm.queries import copies_for_mix

WORDS = {"one": "river water stone the of and bridge".split(), "two": "fluss wasser stein der und die brücke".split()}


def invented(rng: random.Random, lang: str, words: int = 30) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(words))


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(1)
    train = [(invented(rng, lang), lang) for lang in WORDS for _ in range(30)] + [(None, "one"), ("water", None)]
    model = train_language_model(spark.createDataFrame(train, "text string, lang string"))
    texts = {1: invented(rng, "one"), 2: invented(rng, "two"), 3: None, 4: "", 5: "12 + 3 = ½", 6: "WASSERSTEIN",
             7: "bridges", 8: "brücke", 9: invented(rng, "two", 50_000), 10: "вода"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'one' lang_pred", "1 id")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {i: r.lang_pred for i, r in found.items()} == {
        1: "one", 2: "two", 3: "und", 4: "und", 5: "und", 6: "two", 7: "one", 8: "two", 9: "two", 10: "one"}
    assert all(0 <= r.score <= 1 for r in found.values()) and found[1].score > 0.9 and found[3].score == 0


def test_no_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, train_language_model(docs)).first().lang_pred == "und"
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, train_quality_model(docs, labels)).first().score == 0.5
    assert identify_languages(docs.limit(0), train_language_model(docs)).collect() == []


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(240):  # made-up junk: shouting, or one word over and over
        text = invented(rng, "one")
        rows.append((i, text if i % 2 else rng.choice([text.upper() + "!!", " ".join([text.split()[0]] * 30)]), i % 2))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 160] + [(900, None), (999, 1)],
                                   "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 160]) > 0.95
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())


def test_forward_recursion_equals_the_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    emit = rng.random((SYMBOLS, 2))
    model = StateModel(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), emit / emit.sum(axis=0))
    for length in (1, 2, 5):
        symbols = rng.integers(0, 50, length).astype(np.int32)
        total = 0.0
        for path in np.ndindex(*[2] * length):
            p = model.start[path[0]] * model.emit[symbols[0], path[0]]
            for t in range(1, length):
                p *= model.move[path[t - 1], path[t]] * model.emit[symbols[t], path[t]]
            total += p
        assert log10_likelihood(model, [symbols, symbols[:1]])[0] == pytest.approx(math.log10(total))


def test_training_rounds_never_lower_the_likelihood():
    rng = np.random.default_rng(4)
    texts = [np.append(rng.integers(0, 9, 20) + 10 * (i % 2), END).astype(np.int32) for i in range(40)]
    counts = np.vstack([rng.random((SYMBOLS, 3)), np.ones((4, 3))])
    scores = []
    for _ in range(8):
        model = model_from_counts(counts, prior=1e-6)
        scores.append(log10_likelihood(model, texts).sum())
        counts = expected_counts(model, texts)
        assert counts[:SYMBOLS].sum() == pytest.approx(sum(map(len, texts)), rel=1e-4)
        assert counts[-1, 0] == pytest.approx(scores[-1])
    assert all(b >= a - 0.5 for a, b in zip(scores[1:], scores[2:])) and scores[-1] > scores[0]


def test_copies_of_a_text_enter_the_starting_sample_once(spark):
    texts = [[1, 2, END]] * 500 + [[3] * 5000 + [END]] * 3 + [[n, END] for n in range(4, 9)]
    encoded = spark.createDataFrame([(t,) for t in texts], "symbols array<int>")
    sample = [s.tolist() for s in _starting_sample(encoded, len(texts), 1000)]
    assert sorted(sample) == sorted([[1, 2, END], [3] * PIECE, [3] * PIECE, [3] * (5000 - 2 * PIECE) + [END],
                                     *texts[-5:]])
    assert len(_starting_sample(encoded, 1, 4)) == 4


def test_likelihood_counts_and_base_score(spark):
    rng = random.Random(6)
    texts = {i: invented(rng, "one" if i % 2 else "two") for i in range(40)} | {50: None, 51: "", 52: "New words\x0bHERE", 53: "of"}
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, symbols int")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 30).collect()}
    seen = Counter(w for i in range(30) for w in [*texts[i].split(), None])
    total, distinct = sum(seen.values()), len(seen)
    for i, text in texts.items():
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in seen for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert sum(rows[i].score for i in range(30, 40)) > sum(rows[i].base_score for i in range(30, 40))
    untrained = score_texts(docs.limit(3), F.lit(False)).collect()
    assert [r.train_tokens for r in untrained] == [0] * 3 and all(math.isfinite(r.score) for r in untrained)


ARTICLE = "A long enough paragraph &amp; with <b>bold</b> text,<br>a second line &#233; and&nbsp;more words to read here."
PLAIN = "A long enough paragraph & with bold text, a second line é and more words to read here."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("<nav><a href=x>Home</a></nav>", ""),
    (f"<nav>Menu</nav><article><h1>Title</h1><p>{ARTICLE}</p><p>Short.</p></article><footer>&copy; me</footer>",
     f"Title\n\n{PLAIN}\n\nShort."),
    (f"<body class=has-sidebar><header>Site</header><main><p>{ARTICLE}<p>{ARTICLE}<aside>Other</aside>"
     "<div class='post-comments'><p>First!</p></div><form>Name <input></form><p>End</p></main>",
     f"{PLAIN}\n\n{PLAIN}\n\nEnd"),
    (f"<ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul><div><p>{ARTICLE}</p><p>{ARTICLE}</p></div>"
     "<div class='cookie-notice'>We use cookies</div><script>var t='</p>';</script><!-- <p>no</p> --><p>", f"{PLAIN}\n\n{PLAIN}"),
    (f"<article><p>{ARTICLE}</p></article><footer>cut off &am", PLAIN),
    ("<article><p>a < b and 3 > 2</p></article>", "a < b and 3 > 2"),
    # A story in a plain element beside the teaser of another one.
    (f"<div class=story>{f'<p>{ARTICLE}</p>' * 9}</div><article class=card><p>Read this next.</p></article>",
     "\n\n".join([PLAIN] * 9)),
    # Forms and marked elements around the whole story, and around each paragraph.
    (f"<form id=aspnetForm><nav>Menu</nav><div><p>{ARTICLE}</p><p>{ARTICLE}</p></div></form>", f"{PLAIN}\n\n{PLAIN}"),
    (f"<div class='elementor-widget text'><p>{ARTICLE}</p></div>" * 3 + "<div class=ad>Buy now</div>",
     "\n\n".join([PLAIN] * 3)),
    (f"<article><p>{ARTICLE}</p></article><div class=comments>{f'<p>{ARTICLE}</p>' * 5}</div>", PLAIN),
    # Short stories outside an article element.
    ("<nav><a href=x>Home</a></nav><div><p>Rain is on its way.</p></div>", "Rain is on its way."),
    ("<div><p>Rain comes.</p><p>Take an umbrella with you today.</p><p>Bye.</p></div><footer>Us</footer>",
     "Rain comes.\n\nTake an umbrella with you today.\n\nBye."),
    (f"<div><p>{ARTICLE}</p><p>{ARTICLE}</p><div class=ad>Buy</div><ul><li><a href=1>One</a></ul><p>The end.</p></div>",
     f"{PLAIN}\n\n{PLAIN}\n\nThe end."),
    # Sections of the story whose names are ordinary words, and boxes of the same names.
    (f"<article><p>{ARTICLE}</p><div class=related-work><p>{ARTICLE}</p></div><div class=related><a href=1>Read {PLAIN}</a></div>"
     f"<section id=social><p>{ARTICLE}</p></section><div class=share>Share this</div></article>", "\n\n".join([PLAIN] * 3)),
    (f"<div class=story><p>{ARTICLE}</p><p>{ARTICLE}</p><p>{ARTICLE}</p><section id=social><p>{ARTICLE}</p></section></div>"
     f"<div class=recommended><p>{ARTICLE}</p></div>", "\n\n".join([PLAIN] * 4)),
    # Quotes that open no value, and formulas.
    (f"<article><p title=it's>{ARTICLE}</p><p>It's late.</p><div class=\"a\"\">It's over.</div></article>",
     f"{PLAIN}\n\nIt's late.\n\nIt's over."),
    ("<article><p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds.</p></article>", "So a=1 holds."),
    ("<div class=ad>Buy two of these and get the third one free, only today and only here.</div><article><h1>Rain</h1></article>",
     "Rain"),
    # Teasers and comments in article elements of their own, and an article within an outer one.
    (f"<main><h1>Title</h1><article><p>{ARTICLE}</p></article><article><p>Read this next.</p></article></main>",
     f"Title\n\n{PLAIN}"),
    (f"<article><h1>Title</h1><article><p>{ARTICLE}</p><article>First!</article></article></article>", f"Title\n\n{PLAIN}"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_long_pages_of_unclosed_elements():
    start = time.monotonic()
    assert main_text("<ul><li>x" * 20_000 + "</div></ol>" * 20_000).count("x") == 20_000
    assert time.monotonic() - start < 10


def test_page_columns(spark):
    pages = spark.createDataFrame([(1, "u", f"<article><p>{ARTICLE}</p></article>", 5), (2, None, None, 6)],
                                  "page_id long, url string, html string, text int")
    rows = extract_main_text(pages, keep=("page_id", "url")).orderBy("page_id").collect()
    assert [tuple(r) for r in rows] == [(1, "u", PLAIN, len(PLAIN)), (2, None, "", 0)]


def filled_targets(sizes: dict, weights, share: float, limit: float) -> dict:
    """Brute force: share out, cut at the limit and share out the excess until nothing is above it."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        open_ = [s for s in order if s not in full]
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: limit * sizes[s] for s in open_ if target[s] > limit * sizes[s]}
        if not over:
            return full | target
        full |= over


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    docs = [(i, rng.choice(["a", "b", "b", "b", "b", "c", "", None]), rng.choice([0, 1, 7, 7, 50, rng.randrange(400)]))
            for i in range(900)] + [(1, "a", 5), (None, "b", 7), (1000, "b", None)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long").selectExpr("*", "1 n", "2.5 rate")
    sizes: dict = defaultdict(int)
    for _, source, size in docs:
        sizes[source] += size or 0
    totals = spark.createDataFrame(list(sizes.items()), "mix_group string, group_size long")
    targets = proportional_targets(totals, (5, 2, 1), 1.5, 2.0)
    want = filled_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert {r.mix_group: r.target for r in targets.collect()} == pytest.approx(want)
    runs = [sorted(map(tuple, balanced_copies(frame, targets, "doc_id", "source", "size").collect()), key=repr)
            for _ in range(2)]
    taken: dict = defaultdict(int)
    for _, source, size, _, copies in runs[0]:
        taken[source] += size * copies
        assert 0 <= copies <= 2
    assert runs[0] == runs[1] and len(runs[0]) == len(docs)
    assert all(abs(taken[s] - want[s]) <= 7 for s in want)


def test_mix_tilts_prior_rates(spark):
    docs = spark.createDataFrame([(i, "a", 10, 3.0 if i < 50 else 1.0) for i in range(100)],
                                 "doc_id long, source string, size long, prior double")
    targets = spark.createDataFrame([("a", 1200.0)], "mix_group string, target double")
    rates = {r.doc_id: r.rate for r in balanced_copies(docs, targets, "doc_id", "source", "size", "prior").collect()}
    # 50 documents reach the limit of two copies; the others make up the rest.
    assert rates[0] == pytest.approx(1.8) and rates[99] == pytest.approx(0.6)
    assert balanced_copies(docs.limit(0), targets, "doc_id", "source", "size").collect() == []


def test_mix_takes_unique_texts_before_repeated_ones(spark):
    docs = [(i, "one text that many pages share", "a") for i in range(300)]
    docs += [(i, f"text {i} of its own", "a") for i in range(300, 400)] + [(400, None, "a"), (401, "b only", "b")]
    rows = copies_for_mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    rates = {r.doc_id: r.rate for r in rows}
    assert rates[399] == pytest.approx(2.0) and rates[0] < 1.5
    assert abs(sum(r.taken for r in rows if r.source == "a") - rows[0].target) <= 5


def test_packing_keeps_every_word_and_every_rule(spark):
    rng = random.Random(9)
    docs = [(i, rng.choice([3, 40, 40, 90, rng.randrange(250)]), rng.choice(["a", "a", "a", "b", "c", None]),
             rng.choice([None, 1, 2, i, i])) for i in range(800)] + [(5, 40, "a", 5), (900, None, "a", None), (901, 0, "b", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, size long, source string, cluster long").selectExpr("*", "1 piece")
    rows = pack_documents(frame, capacity=100, per_source=2).collect()
    words: Counter = Counter()
    sequences = defaultdict(list)
    for r in rows:
        words[r.doc_id] += r.n_words
        sequences[r.sequence_id].append(r)
    assert words == Counter({i: sum(d[1] or 0 for d in docs if d[0] == i) for i in {d[0] for d in docs}})
    facts = {d[0]: d for d in docs}
    share = Counter()
    for d in docs:
        share[d[2]] += (d[1] or 0) / sum(e[1] or 0 for e in docs)
    for held in sequences.values():
        held.sort(key=lambda r: (r.start, r.n_words))
        assert held[0].start == 0 and all(b.start == a.start + a.n_words for a, b in zip(held, held[1:]))
        assert held[-1].start + held[-1].n_words <= 100
        clusters = [facts[r.doc_id][3] for r in held if facts[r.doc_id][3] is not None]
        assert len(clusters) == len(set(clusters))
        for i, r in enumerate(held):
            source = facts[r.doc_id][2]
            before = [h.n_words for h in held[:i] if facts[h.doc_id][2] == source]
            assert len(before) < 2 or sum(before) < 2 * share[source] * 100
    assert pack_documents(frame.limit(0)).collect() == []


@pytest.mark.parametrize("sources", [0, 1, 3, 20])
def test_sequences_are_full_whatever_the_number_of_sources(spark, sources):
    """Without sources (all null), with one, few and many: at least 95 % full."""
    rng = random.Random(sources)
    docs = [(i, rng.randrange(20, 601), f"s{rng.randrange(sources)}" if sources else None, None) for i in range(4096)]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, size long, source string, cluster long")).collect()
    assert sum(d[1] for d in docs) >= 0.95 * 2048 * len({r.sequence_id for r in rows})


def test_packing_is_nearly_as_tight_as_plain_best_fit(spark):
    """One source holds two thirds of the words; plain best fit knows neither sources nor clusters."""
    rng = random.Random(4)
    docs = [(i, rng.randrange(1, 900), rng.choice("aaaabc"), i // 2) for i in range(3000)]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, size long, source string, cluster long")).collect()
    rooms: list[int] = []
    for size in sorted((d[1] for d in docs), reverse=True):
        fitting = [room for room in rooms if room >= size]
        room = min(fitting, default=2048)
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
    assert len({r.sequence_id for r in rows}) <= 1.03 * len(rooms)
