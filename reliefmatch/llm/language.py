"""Language identification: known words first, character n-grams for the rest.

A text's words are looked up in a table of per-language log frequencies. A word
that training never saw is scored by its character n-grams instead, from the
longest order of which any is known down to single letters.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import fetched

UNKNOWN = "und"
GRAM_ORDERS = (5, 4, 3, 2, 1)
# Scores of unseen words kept per worker, so that memory stays bounded whatever the vocabulary.
REMEMBERED_WORDS = 200_000

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def words_of(text: str) -> list[str]:
    """The lower-case words of a text: runs of letters, in composed form."""
    return _WORD.findall(unicodedata.normalize("NFC", text).lower())


def grams_of(word: str, order: int) -> list[str]:
    """The character n-grams of a word, with its edges marked (single letters are unmarked)."""
    marked = f"\x02{word}\x03" if order > 1 else word
    return [marked[i:i + order] for i in range(len(marked) - order + 1)]


@dataclass
class LanguageModel:
    """Log frequencies: row ``words[w]`` or ``grams[g]`` of ``log_freq``, one column per language."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    log_freq: np.ndarray

    def unseen(self, word: str) -> np.ndarray:
        for order in GRAM_ORDERS:
            rows = [i for i in map(self.grams.get, grams_of(word, order)) if i is not None]
            if rows:
                return self.log_freq[rows].mean(axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)

    def predict(self, text: str | None, memory: dict[str, np.ndarray]) -> tuple[str, float]:
        counts = Counter(words_of(text)) if text and self.languages else None
        if not counts:
            return UNKNOWN, 0.0
        known, known_n, total = [], [], self.prior.copy()
        for word, n in counts.items():
            row = self.words.get(word)
            if row is not None:
                known.append(row)
                known_n.append(n)
                continue
            vector = memory.get(word)
            if vector is None:
                if len(memory) >= REMEMBERED_WORDS:
                    memory.clear()
                vector = memory[word] = self.unseen(word)
            total += n * vector
        if known:
            total += np.asarray(known_n, dtype=np.float32) @ self.log_freq[known]
        best = int(total.argmax())
        # Neighbouring words are not independent evidence: the root of their number softens the certainty.
        odds = np.exp((total - total[best]) / np.sqrt(sum(counts.values())))
        return self.languages[best], float(1.0 / odds.sum())


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: Counter = Counter()
        for lang, text in zip(batch["lang"], batch["text"]):
            for word, n in Counter(words_of(text)).items():
                seen[lang, word] += n
        yield pd.DataFrame([(lang, word, n) for (lang, word), n in seen.items()], columns=["lang", "word", "n"])


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: Counter = Counter()
        for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
            for order in GRAM_ORDERS:
                for gram in grams_of(word, order):
                    seen[lang, gram] += n
        yield pd.DataFrame([(lang, gram, n) for (lang, gram), n in seen.items()], columns=["lang", "gram", "n"])


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         docs_per_language: int = 2000, min_count: int = 3) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled texts.

    At most about ``docs_per_language`` texts of each language are read,
    picked by a hash of the text, which bounds the model; words and n-grams
    seen fewer than ``min_count`` times are left to the shorter n-grams. Rows
    without text or label are ignored. Without any labelled text the model
    knows no language and predicts ``und`` throughout.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0, np.float32), {}, {}, np.zeros((0, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (
        lang, min(1.0, docs_per_language / sizes[lang]))]), F.col("lang"))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    words = (sample.mapInPandas(_count_words, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    grams = (words.mapInPandas(_count_grams, "lang string, gram string, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    prior = np.log(np.array([sizes[lang] for lang in languages], dtype=np.float32) / sum(sizes.values()))

    column = {lang: i for i, lang in enumerate(languages)}
    index: list[dict[str, int]] = []
    tables = []
    for counts, name in ((words, "word"), (grams, "gram")):
        seen = fetched(counts.filter(F.col("n") >= min_count))
        names = {x: i for i, x in enumerate(sorted(seen[name].unique()))}
        table = np.full((len(names), len(languages)), 0.5, dtype=np.float64)
        table[seen[name].map(names).to_numpy(dtype=int), seen["lang"].map(column).to_numpy(dtype=int)] += seen["n"]
        order = np.array([len(x) for x in names]) if name == "gram" else np.zeros(len(names), dtype=int)
        for k in np.unique(order):  # frequencies are relative to all words, or to all n-grams of one order
            table[order == k] /= table[order == k].sum(axis=0)
        offset = len(tables[0]) if tables else 0
        index.append({x: i + offset for x, i in names.items()})
        tables.append(table)
    return LanguageModel(languages, prior, index[0], index[1], np.log(np.vstack(tables)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The id of every row with ``lang_pred`` and its certainty ``score`` (0 to 1), from the whole text.

    A text that is null or holds no letter is ``und`` with score 0. A text in
    letters no language was seen with gets the most frequent language. Ties
    go to the first language by name. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory: dict[str, np.ndarray] = {}
        for batch in batches:
            found = [shared.value.predict(text, memory) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found]})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(predict, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
