"""Language-model scores of texts from a hidden Markov model.

Latent states emit *symbols*: each of the most frequent words is a symbol of its
own, every other word belongs to a class named by its ending. A word of a class
then costs its share of the class, so the model gives every possible text a
probability. States are trained by Baum-Welch: expected counts are gathered in
each partition and summed, round by round. The scaled forward recursion gives the
exact probability of a whole text.

The word counts of the corpus grow with it and stay distributed. A fixed number of
frequent words is shipped to the tasks; all others meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import fetched, stored

SHIPPED_WORDS = 100_000     # frequent words whose counts are shipped to every task
OWN_SYMBOLS = 20_000        # of these, the ones that states emit as symbols of their own
ENDINGS = 256               # classes for all other words
END = OWN_SYMBOLS + ENDINGS  # the symbol that closes every text
SYMBOLS = END + 1
STATES = 12
PIECE = 2048                # training handles longer texts piece by piece; scoring never cuts them
BLOCK = 1 << 19             # symbols worked on at a time
ROWS = 1000                 # texts encoded at a time


def tokens_of(text: str | None) -> list[bytes]:
    """Words between white space, ASCII capitals lowered, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


@dataclass
class Vocabulary:
    """Corpus totals and the counts of the shipped words."""

    rank: dict[bytes, int]
    log_count: np.ndarray       # log10(count + 1) of the shipped words
    symbol: np.ndarray          # their symbols
    class_log: np.ndarray       # log10 of each ending's normaliser
    train_tokens: int
    train_words: int
    train_texts: int


@dataclass
class StateModel:
    start: np.ndarray       # (states)
    move: np.ndarray        # (states, states)
    emit: np.ndarray        # (symbols, states)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; each task sums its own rows before the exchange."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens_of(text))
                if len(seen) > 250_000:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """Totals, and the most frequent words down to the count that keeps them within the shipped number."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    least, held, tokens, words = 0, 0, 0, 0
    for row in by_count.toLocalIterator():
        if held + row["words"] <= SHIPPED_WORDS:
            held, least = held + row["words"], row["n"]
        else:
            held = SHIPPED_WORDS + 1
        tokens, words = tokens + row["n"] * row["words"], words + row["words"]
    top = fetched(counts.filter(F.col("n") >= max(least, 1))) if least else pd.DataFrame({"word": [], "n": []})
    top = top.assign(word=[bytes(w) for w in top["word"]]).sort_values(["n", "word"], ascending=[False, True])
    own = top["word"].iloc[:OWN_SYMBOLS]
    in_top = Counter(_ending(w) for w in own)
    n_top = np.zeros(ENDINGS)
    np.add.at(n_top, [_ending(w) for w in own], top["n"].iloc[:OWN_SYMBOLS].to_numpy(dtype=float))
    ending = F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS
    size = np.ones(ENDINGS)  # one share is left for words never seen
    for row in counts.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        size[row["e"]] += row["n"] - n_top[row["e"]] + row["v"] - in_top[row["e"]]
    symbol = np.array([i if i < OWN_SYMBOLS else OWN_SYMBOLS + _ending(w) for i, w in enumerate(top["word"])], dtype=np.int32)
    return Vocabulary({w: i for i, w in enumerate(top["word"])}, np.log10(top["n"].to_numpy(dtype=float) + 1), symbol,
                      np.log10(size), tokens + n_texts, words + (n_texts > 0), n_texts)


def encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as symbol sequences, with what the shipped counts say and the words that still need theirs."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = shared.value
        for batch in (b.iloc[i:i + ROWS] for b in batches for i in range(0, max(1, len(b)), ROWS)):
            out = []
            for text in batch["text"]:
                words = tokens_of(text)
                ranks = np.array([v.rank.get(w, -1) for w in words], dtype=np.int64)
                symbols = np.full(len(words) + 1, END, dtype=np.int32)
                rare_at = np.flatnonzero(ranks < 0)
                rare = [words[i] for i in rare_at]
                known = ranks[ranks >= 0]
                symbols[np.flatnonzero(ranks >= 0)] = v.symbol[known]
                symbols[rare_at] = [OWN_SYMBOLS + _ending(w) for w in rare]
                classed = symbols[:-1][symbols[:-1] >= OWN_SYMBOLS] - OWN_SYMBOLS
                known_log = v.log_count[known]
                out.append((symbols, rare, len(words) + 1, len(known), known_log.sum(),
                            known_log[v.symbol[known] >= OWN_SYMBOLS].sum() - v.class_log[classed].sum()))
            yield batch.drop(columns="text").assign(**dict(zip(
                ["symbols", "rare", "n_tokens", "n_shipped", "shipped_log", "class_log"],
                map(list, zip(*out)) if out else [[]] * 6)))

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInPandas(encode, f"{kept}, symbols array<int>, rare array<binary>, n_tokens long, "
                                     "n_shipped long, shipped_log double, class_log double")


def _blocks(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of like length side by side: their numbers, lengths and a (time, sequence) matrix."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order):
        longest = max(1, lengths[order[at]])
        rows = order[at:at + max(1, BLOCK // longest)]
        matrix = np.zeros((longest, len(rows)), dtype=np.int32)
        for i, row in enumerate(rows):
            matrix[:lengths[row], i] = sequences[row]
        yield rows, lengths[rows], matrix
        at += len(rows)


def log10_likelihood(model: StateModel, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each symbol sequence, by the forward recursion scaled at every step."""
    out = np.zeros(len(sequences))
    for rows, lengths, matrix in _blocks(sequences):
        total = np.zeros(len(rows))
        alpha = np.tile(model.start, (len(rows), 1))
        for t, symbols in enumerate(matrix):
            n = int(np.searchsorted(-lengths, -t, side="left"))  # sequences longer than t
            if t:
                alpha = alpha[:n] @ model.move
            alpha = alpha[:n] * model.emit[symbols[:n]]
            scale = alpha.sum(axis=1)
            alpha /= scale[:, None]
            total[:n] += np.log10(scale)
        out[rows] = total
    return out


def expected_counts(model: StateModel, sequences: list[np.ndarray]) -> np.ndarray:
    """Expected counts summed over the texts, and how likely the model finds them.

    The rows are emissions (one per symbol), moves between states (one per
    state), starts, and a last one that begins with the log10 likelihood.
    """
    k = len(model.start)
    counts = np.zeros((SYMBOLS + k + 2, k))
    pieces = [s[i:i + PIECE] for s in sequences for i in range(0, len(s), PIECE)]
    first = np.array([i == 0 for s in sequences for i in range(0, len(s), PIECE)], dtype=bool)
    for rows, lengths, matrix in _blocks(pieces):
        active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(len(matrix))]
        alphas, scales = [], []
        alpha = np.tile(model.start, (len(rows), 1))
        for t, n in enumerate(active):
            alpha = (alpha[:n] @ model.move if t else alpha[:n]) * model.emit[matrix[t, :n]]
            scale = alpha.sum(axis=1, keepdims=True)
            alpha = alpha / scale
            alphas.append(alpha.astype(np.float32))
            scales.append(scale)
            counts[-1, 0] += np.log10(scale).sum()
        beta = np.ones((len(rows), k))
        moves = np.zeros((k, k))
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            if t + 1 < len(active):
                m = active[t + 1]
                ahead = model.emit[matrix[t + 1, :m]] * beta[:m] / scales[t + 1]
                moves += alphas[t][:m].T @ ahead
                beta[:m] = ahead @ model.move.T
            alphas[t] = alphas[t] * beta[:n]
        counts[SYMBOLS:SYMBOLS + k] += moves * model.move
        counts[-2] += alphas[0][first[rows]].sum(axis=0)
        symbols = np.concatenate([matrix[t, :n] for t, n in enumerate(active)])
        weights = np.concatenate(alphas)
        for state in range(k):
            counts[:SYMBOLS, state] += np.bincount(symbols, weights=weights[:, state], minlength=SYMBOLS)
    return counts


def model_from_counts(counts: np.ndarray, prior: float = 50.0) -> StateModel:
    """Maximum likelihood, with each state's emissions drawn a little towards those of the whole corpus."""
    k = counts.shape[1]
    emissions = counts[:SYMBOLS]
    overall = emissions.sum(axis=1) + 0.5
    overall /= overall.sum()
    emit = (emissions + prior * overall[:, None]) / (emissions.sum(axis=0) + prior)
    move = counts[SYMBOLS:SYMBOLS + k] + 0.1
    start = counts[SYMBOLS + k] + 0.1
    return StateModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit)


def _first_model(sequences: list[np.ndarray], rounds: int, seed: int = 11) -> StateModel:
    """Baum-Welch from random emissions on a small sample, to start the rounds over the whole corpus."""
    rng = np.random.default_rng(seed)
    seen = np.bincount(np.concatenate([*sequences, np.arange(0)]).astype(int), minlength=SYMBOLS) + 0.01
    counts = np.vstack([seen[:, None] * rng.gamma(2.0, 0.5, (SYMBOLS, STATES)),
                        np.eye(STATES) * 100 + 1, np.ones((1, STATES))])
    model = model_from_counts(counts)
    for _ in range(rounds if sequences else 0):
        model = model_from_counts(expected_counts(model, sequences))
    return model


def _starting_sample(encoded: DataFrame, n_texts: int, pieces: int) -> list[np.ndarray]:
    """At most ``pieces`` different stretches of text of at most ``PIECE`` symbols, picked by a hash.

    Copies of a text count once, before anything reaches the driver.
    """
    share = min(1.0, 4 * pieces / max(1, n_texts))
    chosen = (encoded.select("symbols", F.xxhash64("symbols").alias("hash"))
              .filter(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["hash"]))
    starts = F.sequence(F.lit(1), F.size("symbols"), F.lit(PIECE))
    cut = chosen.select(F.explode(F.transform(starts, lambda at: F.slice("symbols", at, PIECE))).alias("piece"))
    sample = fetched(cut.orderBy(F.xxhash64("piece", F.lit(1))).limit(pieces))
    return sorted((np.asarray(s, dtype=np.int32) for s in sample["piece"]), key=lambda s: s.tobytes())


def train_states(encoded: DataFrame, n_texts: int, least_gain: float = 1e-3, most_rounds: int = 20,
                 sample_pieces: int = 1500, sample_rounds: int = 25) -> StateModel:
    """Baum-Welch over all encoded training texts.

    A bounded sample gives the starting point. Every further round passes over
    all texts, one partial sum per task, until a round raises the log likelihood
    by less than ``least_gain`` of its size.
    """
    model = _first_model(_starting_sample(encoded, n_texts, sample_pieces), sample_rounds)
    columns = [f"s{i}" for i in range(STATES)]
    schema = "symbol int, " + ", ".join(f"{c} double" for c in columns)
    before = -np.inf
    for _ in range(most_rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def gather(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            total = np.zeros((SYMBOLS + STATES + 2, STATES))
            for batch in batches:
                total += expected_counts(shared.value, list(batch["symbols"]))
            rows = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[rows], columns=columns).assign(symbol=rows)

        summed = fetched(encoded.select("symbols").mapInPandas(gather, schema).groupBy("symbol")
                         .agg(*[F.sum(c).alias(c) for c in columns]))
        counts = np.zeros((SYMBOLS + STATES + 2, STATES))
        counts[summed["symbol"]] = summed[columns]
        model, likelihood = model_from_counts(counts), counts[-1, 0]
        if likelihood - before <= least_gain * abs(likelihood):
            break
        before = likelihood
    return model


def score_texts(docs: DataFrame, train, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all whole texts with a model learned from the rows where ``train`` holds.

    Returns one row per input row: the id, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under smoothed single-word frequencies) and ``score``
    (log10 probability under the hidden Markov model).

    Null texts count as empty: they hold the end token only. Repeated rows are
    scored one by one. A null ``train`` counts as false; with no training rows,
    every token costs the same. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    n_texts = texts.filter("train").count()
    counts = stored(count_words(texts.filter("train").select("text")), "word-counts")
    vocabulary = build_vocabulary(counts, n_texts)
    encoded = stored(encode_texts(texts, vocabulary).withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = train_states(encoded.filter("train"), n_texts)

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def likelihood(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = log10_likelihood(shared.value, list(batch["symbols"]))
            yield batch.drop(columns="symbols").assign(state_log=found)

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = (encoded.select("row", "id", "symbols", "n_tokens", "n_shipped", "shipped_log", "class_log")
              .mapInPandas(likelihood, f"row long, id {id_type}, n_tokens long, n_shipped long, shipped_log double, "
                                       "class_log double, state_log double"))
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    rare_log, n_rare = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    every = float(np.log10(vocabulary.train_tokens + vocabulary.train_words + 1))
    end = float(np.log10(n_texts + 1))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_shipped") + n_rare + int(n_texts > 0)).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (F.col("shipped_log") + rare_log + end - F.col("n_tokens") * every).alias("base_score"),
        (F.col("state_log") + F.col("class_log") + rare_log).alias("score"))
