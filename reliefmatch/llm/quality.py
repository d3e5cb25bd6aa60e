"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every term has a fixed sparse *index vector* drawn from its hash. A word's
vector is the sum of the index vectors of the terms it occurs next to, learned
from a bounded sample of labelled texts. Each token also carries the index
vector of its shape (letter case and punctuation), so tokens that training never
saw still say something. A document is the mean over its tokens and the mean over
its distinct tokens; a two-layer network turns that into a probability, whose
temperature is fitted on texts held back from training.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import fetched, stored

DIM = 64          # length of all vectors; a power of two
NONZERO = 4       # entries of +1 or -1 in an index vector
WINDOW = 2        # neighbours on either side that make up a word's vector
CACHED_TOKENS = 1 << 16
ENCODED = "encoded_text"
REPEAT = "\x00repeat"   # marks a token equal to the one before it


def index_vectors(terms: list[str]) -> np.ndarray:
    """The sparse random vectors of terms, the same in every process."""
    hashes = np.array([xxhash.xxh64_intdigest(t) for t in terms], dtype=np.uint64)
    out = np.zeros((len(terms), DIM), dtype=np.float32)
    rows = np.arange(len(terms))
    for k in range(NONZERO):
        part = hashes >> np.uint64(8 * k)
        sign = ((part >> np.uint64(7)) & np.uint64(1)).astype(np.float32) * 2 - 1
        np.add.at(out, (rows, (part % np.uint64(DIM)).astype(int)), sign)
    return out


def shape_of(token: str) -> str:
    """Letter case and the kinds of punctuation in a token, as a term of its own."""
    case = "upper" if token.isupper() else "lower" if token.islower() else "title" if token.istitle() else "mixed"
    return f"\x00{case}{''.join(sorted({c for c in token if not c.isalnum()}))}"


@dataclass
class Encoder:
    """Turns texts into pooled vectors; remembers the vectors of a bounded number of tokens."""

    vocabulary: dict[str, int]
    vectors: np.ndarray
    rows: dict[str, int] = field(default_factory=dict)
    cache: np.ndarray | None = None

    def _vectors(self, tokens: list[str]) -> np.ndarray:
        if self.cache is None:
            self.cache = np.zeros((CACHED_TOKENS, 2 * DIM), dtype=np.float32)
        new = [t for t in tokens if t not in self.rows]
        if len(self.rows) + len(new) > CACHED_TOKENS:
            self.rows.clear()
            new = tokens
        if new:
            start = len(self.rows)
            at = slice(start, start + len(new))
            self.rows.update(zip(new, range(start, start + len(new))))
            self.cache[at, :DIM] = index_vectors([shape_of(t) for t in new])
            known = [self.vocabulary.get(t.lower(), -1) for t in new]
            self.cache[at, DIM:] = self.vectors[known]
        return self.cache[[self.rows[t] for t in tokens]]

    def encode(self, text: str | None) -> np.ndarray:
        """Mean over tokens and mean over distinct tokens; zeros for an empty text."""
        tokens = (text or "").split()
        pooled = np.zeros((2, 2 * DIM), dtype=np.float32)
        if not tokens:
            return pooled.ravel()
        counts = iter(Counter(tokens).items())
        distinct = 0
        while part := list(islice(counts, CACHED_TOKENS // 2)):
            found = self._vectors([t for t, _ in part])
            pooled[0] += np.array([n for _, n in part], dtype=np.float32) @ found
            pooled[1] += found.sum(axis=0)
            distinct += len(part)
        repeats = sum(map(eq, tokens, islice(tokens, 1, None)))
        pooled[0, :DIM] += repeats * index_vectors([REPEAT])[0]
        pooled[0] /= len(tokens)
        pooled[1] /= distinct
        return pooled.ravel()


def _context_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch, each word with the sum of its neighbours' index vectors and its count."""
    for batch in batches:
        names: dict[str, int] = {}
        texts = [[names.setdefault(t, len(names)) for t in (text or "").lower().split()] for text in batch["text"]]
        index = index_vectors(list(names))
        sums = np.zeros((len(names), DIM), dtype=np.float32)
        counts = np.bincount(np.array([t for ids in texts for t in ids], dtype=int), minlength=len(names))
        for ids in texts:
            ids = np.array(ids, dtype=int)
            around = np.zeros((len(ids), DIM), dtype=np.float32)
            for step in range(1, min(WINDOW, len(ids) - 1) + 1):
                around[step:] += index[ids[:-step]]
                around[:-step] += index[ids[step:]]
            if len(ids):
                order = np.argsort(ids, kind="stable")
                firsts = np.flatnonzero(np.diff(ids[order], prepend=-1))
                sums[ids[order][firsts]] += np.add.reduceat(around[order], firsts, axis=0)
        yield pd.DataFrame(sums, columns=_COLUMNS).assign(word=list(names), n=counts)


_COLUMNS = [f"v{i}" for i in range(DIM)]


def learn_word_vectors(texts: DataFrame, min_count: int = 5) -> Encoder:
    """Random-indexing vectors of all words seen ``min_count`` times or more, at unit length."""
    schema = ", ".join(f"{c} float" for c in _COLUMNS) + ", word string, n long"
    learned = fetched(texts.mapInPandas(_context_sums, schema).groupBy("word")
                      .agg(F.sum("n").alias("n"), *[F.sum(c).cast("float").alias(c) for c in _COLUMNS])
                      .filter(F.col("n") >= min_count)).sort_values("word")
    vectors = learned[_COLUMNS].to_numpy(dtype=np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # The last row, reached with -1, stands for words without a vector.
    return Encoder({w: i for i, w in enumerate(learned["word"])}, np.vstack([vectors, np.zeros((1, DIM), np.float32)]))


@dataclass
class Network:
    """Two layers: tanh units, then one logit, divided by the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -60, 60)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 128,
                  rate: float = 3e-3, decay: float = 1e-4, seed: int = 7) -> Network:
    """Fit with Adam on four fifths of the rows and calibrate the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-3,
                  rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                  rng.normal(0, hidden ** -0.5, hidden), np.zeros(1))
    names = ["w1", "b1", "w2", "b2"]
    first, second = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    t = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
            z = (x[rows] - net.mean) / net.scale
            h = np.tanh(z @ net.w1 + net.b1)
            error = (1 / (1 + np.exp(-np.clip(h @ net.w2 + net.b2, -60, 60))) - y[rows]) / len(rows)
            back = np.outer(error, net.w2) * (1 - h * h)
            slopes = {"w1": z.T @ back + decay * net.w1, "b1": back.sum(axis=0),
                      "w2": h.T @ error + decay * net.w2, "b2": error.sum(keepdims=True)}
            t += 1
            for n in names:
                first[n] = 0.9 * first[n] + 0.1 * slopes[n]
                second[n] = 0.999 * second[n] + 0.001 * slopes[n] ** 2
                step = first[n] / (1 - 0.9 ** t) / (np.sqrt(second[n] / (1 - 0.999 ** t)) + 1e-8)
                setattr(net, n, getattr(net, n) - rate * step)
    if len(held):
        logits = net.logits(x[held])
        choices = np.geomspace(0.25, 8, 41)
        net.temperature = float(min(choices, key=lambda c: np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / c)
                                    .mean()))
    return net


def _encoded(texts: DataFrame, encoder: Encoder, columns: str, finish) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.array([shared.value.encode(text) for text in batch[ENCODED]], dtype=np.float32)
            yield finish(batch, vectors.reshape(len(batch), 4 * DIM))

    return texts.mapInPandas(encode, columns)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_texts: int = 12_000) -> tuple[Encoder, Network]:
    """Learn from the texts that ``labels`` marks 0 or 1.

    ``max_texts`` labels, picked by a hash of the id, bound what the vectors,
    the network and the calibration are fitted to. Null texts count as empty;
    null labels and labels without a text are ignored. Without any labelled
    text, every text scores 0.5.
    """
    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_texts))
    sample = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .join(F.broadcast(picked), "id").select("text", "label"))
    sample = stored(sample, "labelled-texts")
    encoder = learn_word_vectors(sample)
    seen = fetched(_encoded(sample.withColumnRenamed("text", ENCODED), encoder, "label double, vector array<float>",
                            lambda batch, v: pd.DataFrame({"label": batch["label"], "vector": list(v)})))
    if seen.empty:
        width = 4 * DIM
        return encoder, Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1),
                                np.zeros(1))
    x = np.vstack(seen["vector"].to_numpy())
    order = np.lexsort((seen["label"], *x[:, :8].T))  # the same order whatever the tasks' timing
    return encoder, train_network(x[order], seen["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: tuple[Encoder, Network], text_col: str = "text",
                  keep: list[str] | tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with ``score``, the probability that its whole text is good.

    Null texts score as empty ones. Columns not named in ``keep`` are ignored.
    """
    encoder, network = model
    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    texts = docs.select(*keep, F.col(text_col).alias(ENCODED))
    return _encoded(texts, encoder, kept + "score double",
                    lambda batch, v: batch.drop(columns=ENCODED).assign(score=network.probability(v)))
