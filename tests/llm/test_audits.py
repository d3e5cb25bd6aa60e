"""Filter interactions, whitening and address rules, against brute-force versions on small rows."""

from __future__ import annotations

import math
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefmatch.llm import queries
from reliefmatch.llm.url_rules import ALLOW, BLOCK, Rule, alias_targets, judge_pages
from reliefmatch.llm.whitening import refined_eigenvectors, whiten

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _fails(text, earlier):
    words = [w for w in re.split("[ \t\n\x0b\f\r]+", text) if w]
    return {f for f, failed in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier}.items() if failed}


def _audit(docs, labels):
    """Every order run step by step over the documents themselves."""
    marks = {i: (q, t) for i, q, t in labels}
    seen, failed = set(), {}
    for i, text, lang, *_ in sorted(docs, key=lambda d: d[0]):
        failed[i] = (lang or "", _fails(text or "", seen))
        seen.add(text or "")
    rows = {}
    for part in {p for p, _ in failed.values()}:
        mine = {i: f for i, (p, f) in failed.items() if p == part}
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                removed = {i for i in left if f in mine[i]}
                left -= removed
                rows[part, "".join(order), step] = [
                    len(left), len(removed), sum(f in x for x in mine.values()) - len(removed),
                    sum(x == {f} for x in mine.values()), sum(marks.get(i, (0, 0))[0] == 1 for i in removed),
                    sum(marks.get(i, (0, 0))[1] == 1 for i in removed)]
    total = {}
    for (part, order, step), row in rows.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + row[1]
    return {k: (*row, total[k[0], k[1][k[2] - 1]]) for k, row in rows.items()}


def test_filter_interactions_equal_a_run_of_every_order(spark, scratch):
    prose = " ".join(f"word{i}" for i in range(120))
    texts = [prose, prose, None, "", "", " \u00a0 ", "SHOUTING all DAY", "a a a a b", "price $5", prose + " #", prose + " #",
             " ".join(["same"] * 150), prose.upper(), "\x1fx", "é" * 9 + "A", "tab\tnew\nline", "x" * 50_000]
    docs = [(i * 7 % 101, text, ["en", "de", None, ""][i % 4], "s", 0) for i, text in enumerate(texts * 3)]
    labels = [(d[0], i % 2, i % 3 // 2) for i, d in enumerate(docs) if i % 5] + [(9999, 1, 1), (None, 1, 1)]
    _write(spark, scratch, documents=(docs, DOCUMENTS), labels=(labels, LABELS))
    got = {tuple(r[:3]): tuple(r[3:]) for r in queries.filter_interactions(spark, scratch).collect()}
    assert len(got) == 3 * 600
    assert got == _audit(docs, labels)


def test_no_documents_have_no_interactions(spark, scratch):
    _write(spark, scratch, documents=([], DOCUMENTS), labels=([], LABELS))
    assert queries.filter_interactions(spark, scratch).count() == 0


VECTORS = "vec_id long, embedding array<float>, component string, n string"


def _checked_whitening(spark, vectors, components=32):
    """Whiten ``vectors`` and compare every column with plain numpy."""
    rows = [(i, [float(c) for c in v], "clash", None) for i, v in enumerate(vectors)]
    odd = [(None, None), (901, [1.0, None]), (902, [math.nan, 1.0]), (903, [math.inf, 1.0]), (904, []), (905, None)]
    df = spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd], VECTORS)
    got = whiten(df, components).orderBy("component", "vec_id").toPandas()
    x = np.floor(np.asarray(vectors, dtype=np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    rank = min(components, int((values > values[0] * 1e-12).sum()))
    assert sorted(set(got["component"])) == list(range(1, rank + 1)) and len(got) == n * rank
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total)) for row in x]
    z = got["whitened"].to_numpy().reshape(rank, n)
    for k in range(rank):
        part = got[got["component"] == k + 1]
        assert part["deviation"].tolist() == deviation
        assert np.allclose(part["explained"], values[k] / values.sum(), rtol=1e-9)
        # The coordinates come from one unit axis: centred @ axis / sqrt(e), so the axis follows from them.
        axis = centred.T @ z[k] / n / np.sqrt(values[k])
        assert abs(np.linalg.norm(axis) - 1) < 1e-9
        assert np.allclose(centred @ axis / np.sqrt(values[k]), z[k], atol=1e-8)
    return got


@pytest.mark.parametrize("dims", [3, 40])
def test_whitening_equals_numpy(spark, dims):
    rng = np.random.default_rng(dims)
    vectors = rng.normal(size=(300, dims)) * np.linspace(0.1, 3, dims) + 5
    _checked_whitening(spark, np.concatenate([vectors, vectors[:50]]))


def test_whitening_without_full_rank(spark):
    line = np.outer(np.arange(20), [1.0, 2.0, -1.0])
    _checked_whitening(spark, line)
    alike = spark.createDataFrame([(i, [1.0, 2.0], None, None) for i in range(5)], VECTORS)
    assert whiten(alike).count() == 0 and whiten(alike.limit(0)).count() == 0


def test_vectors_of_each_length_are_whitened_for_themselves(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=2 + i % 2).tolist(), None, None) for i in range(60)]
    got = whiten(spark.createDataFrame(rows, VECTORS)).groupBy("component").agg(F.count("*"), F.max("n")).collect()
    assert sorted(map(tuple, got)) == [(1, 60, 30), (2, 60, 30), (3, 30, 30)]


def test_eigenvectors_of_clustered_eigenvalues():
    rng = np.random.default_rng(5)
    wanted = np.array([3.0] * 4 + [2 + 1e-9, 2 + 5e-10, 2.0] + [1e-3] * 5 + [1e-6, 0.0])
    q = np.linalg.qr(rng.normal(size=(14, 14)))[0]
    a = q @ np.diag(wanted) @ q.T
    values, x = refined_eigenvectors((a + a.T) / 2)
    assert np.abs(x.T @ x - np.eye(14)).max() < 1e-14
    assert np.abs(values - wanted).max() < 1e-14
    assert np.abs(a @ x - x * values).max() < 1e-14


PAGES = "page_id long, url string, html string, host string, verdict string"
RULES = (Rule(ALLOW, "org", "/"), Rule(BLOCK, "bad.org", "/es/"), Rule(BLOCK, "com", "/de/"))


def _verdicts(spark, rows):
    return {r.page_id: (r.host, r.path, r.rule, r.verdict)
            for r in judge_pages(spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES), RULES).collect()}


def test_rules_for_addresses(spark):
    assert _verdicts(spark, [
        (1, "http://WWW.Bad.org/es/1?x#y", None), (2, "x://notbad.org/es/", ""), (3, "a.com/de/", None), (4, None, "<p>"),
        (5, "http://com/de/", None), (6, "http://com.net/de/", None), (7, "http://a.org?q=/", None), (8, "", None),
        (9, "http://a.com/de/?u=http://b.org/", None), (10, "http://É.ORG/É", None)]) == {
        1: ("www.bad.org", "/es/1", "bad.org/es/", BLOCK), 2: ("notbad.org", "/es/", "org/", ALLOW), 3: ("", "", None, ALLOW),
        4: ("", "", None, ALLOW), 5: ("com", "/de/", "com/de/", BLOCK), 6: ("com.net", "/de/", None, ALLOW),
        7: ("a.org", "", None, ALLOW), 8: ("", "", None, ALLOW), 9: ("a.com", "/de/", "com/de/", BLOCK),
        10: ("É.org", "/É", "org/", ALLOW)}
    assert _verdicts(spark, []) == {}


def _canonical(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_decisions_reach_aliases(spark):
    got = _verdicts(spark, [
        # a chain of aliases that ends at a blocked address outside the table
        (1, "http://a.net/1", _canonical("/2")), (2, "https://a.net/2#top", _canonical("http://b.com/de/x")),
        (3, "http://c.net/3", '<meta http-equiv=Refresh content="0; URL=http://a.net/1">'),
        # an allowed address outweighs a blocked one, but not that address's own rule
        (4, "http://d.net/", _canonical("http://b.com/de/y")), (5, "http://good.org/", _canonical("http://d.net")),
        (6, "http://b.com/de/y", None),
        # no group, a group without decisions, and links that are only text
        (7, "http://e.net/", None), (8, "http://f.net/", _canonical("http://e.net/g")),
        (9, "http://g.net/", "<!-- " + _canonical("http://b.com/de/x") + " --><script>" + _canonical("http://b.com/de/x") + "</script>"),
        (10, None, _canonical("http://b.com/de/x")), (11, "http://a.net/1", None)])
    assert {i: v[3] for i, v in got.items()} == {1: BLOCK, 2: BLOCK, 3: BLOCK, 4: ALLOW, 5: ALLOW, 6: BLOCK, 7: ALLOW,
                                                8: ALLOW, 9: ALLOW, 10: BLOCK, 11: BLOCK}


def test_alias_targets_of_odd_markup():
    page = ("<link title=it's rel='x CANONICAL' href=one><base href=/up/><link rel=canonical href='two?a=1&amp;b=2'>"
            '<link rel=stylesheet href=no><meta http-equiv=refresh content=5><meta http-equiv="refresh" content="1;three">'
            "<link rel=canonical><link rel=canonical href='http://[bad'>")
    assert alias_targets(page, "http://h.net/d/e") == ["http://h.net/up/one", "http://h.net/up/two?a=1&b=2", "http://h.net/up/three"]
