"""The corpus operators applied to whole stored tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .exact_dedup import exact_duplicates
from .filter_audit import audit_steps, failure_cells
from .html_text import extract_main_text
from .language import identify_languages, train_language_model
from .likelihood import score_texts
from .line_dedup import remove_repeated_lines
from .mixing import balanced_copies, proportional_targets
from .near_dedup import near_duplicates
from .packing import pack_documents
from .quality import score_quality, train_quality_model
from .storage import stored
from .tables import corpus_table
from .url_rules import ALLOW, BLOCK, Rule, judge_pages
from .vector_dedup import near_duplicate_vectors
from .whitening import whiten


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return exact_duplicates(corpus_table(spark, folder, "documents"), keep="largest")


# Words are what lies between blanks and the ASCII control characters for white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to one and a half times their total words, sources weighted 5, 2, 1 in turn."""
    return copies_for_mix(corpus_table(spark, folder, "documents"))


def copies_for_mix(docs: DataFrame) -> DataFrame:
    """Size, source target and copies of every document in the mix; no document is taken more than twice.

    Copies of one text share the prior weight of a single document, so a source
    is filled up with what it says once before what it repeats.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
                               F.xxhash64(text).alias("same"), F.pmod(F.xxhash64("doc_id"), F.lit(64)).alias("slot")),
                   "document-sizes")
    # Copies meet their number by slot, so that a text repeated all over the corpus is not joined in one task.
    times = F.sum(F.count(F.lit(1))).over(Window.partitionBy("same"))
    repeated = sized.groupBy("same", "slot").agg(times.alias("times")).filter("times > 1")
    weighted = sized.join(repeated, ["same", "slot"], "left").withColumn("prior", 1 / F.coalesce("times", F.lit(1)))
    totals = sized.groupBy(F.col("source").alias("mix_group")).agg(F.sum("size").alias("group_size"))
    targets = stored(proportional_targets(totals, weights=(5, 2, 1), share=1.5, max_repeat=2.0), "source-targets")
    copies = balanced_copies(weighted, targets, "doc_id", "source", "size", prior_col="prior", max_repeat=2.0)
    by_source = targets.withColumnRenamed("mix_group", "source").withColumnRenamed("group_size", "source_size")
    return (copies.join(by_source, copies["source"].eqNullSafe(by_source["source"]))
            .select("doc_id", copies["source"], "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fifth."""
    docs = corpus_table(spark, folder, "documents")
    held_out = fold(5) == 0
    model = train_language_model(docs.filter(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def fold(parts: int):
    """The cross-validation fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(corpus_table(spark, folder, "pages"), keep=("page_id", "url"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones outside the held-out fourth."""
    docs = corpus_table(spark, folder, "documents")
    held_out = fold(4) == 2
    model = train_quality_model(docs, corpus_table(spark, folder, "labels").filter(~held_out))
    return (score_quality(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probabilities of every document under the state model and under plain word frequencies."""
    held_out = fold(7) == 2
    scored = score_texts(corpus_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words; texts that differ in case and spacing only never meet."""
    return pack_documents(with_sizes(corpus_table(spark, folder, "documents")))


def with_sizes(docs: DataFrame) -> DataFrame:
    """What packing needs to know: size in words, and a cluster number for texts equal up to case and spacing."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return docs.select("doc_id", F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"), "source",
                       F.xxhash64(plain).alias("cluster"))


def piece_texts(docs: DataFrame, capacity: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """The text of every document in pieces of ``capacity`` words, as packing counts them, white space included."""
    space, word = r"[\x20\x09-\x0D]*+", WORD_PATTERN + "+"
    parts = F.regexp_extract_all("text", F.lit(f"(?:^{space})?(?:{word}{space}){{1,{capacity}}}+"), F.lit(0))
    return (docs.select("doc_id", *keep, F.col("text").alias("whole"), F.posexplode_outer(parts).alias("at", "part"))
            .select("doc_id", *keep, F.coalesce("at", F.lit(0)).cast("long").alias("piece"),
                    F.coalesce("part", "whole").alias("text")))  # a text without words is one piece


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the number of others at a cosine of 0.95 or more, and its group."""
    return near_duplicate_vectors(corpus_table(spark, folder, "embeddings"), least_cosine=0.95)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with later copies of repeated line runs deleted."""
    return remove_repeated_lines(corpus_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 85 % of their three-word shingles."""
    return near_duplicates(corpus_table(spark, folder, "documents"), words=3, percent=85)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every language, in all orders in which they can run.

    A: fewer than 100 words. B: under 80 % of the words are distinct. C: more
    than 10 % capital letters. D: a character of ``#$%&*|``. E: a copy of an earlier document.
    """
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failures = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    cells = failure_cells(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"), failures, "E")
    return audit_steps(stored(cells, "failure-cells"), "ABCDE")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 strongest components of their covariance, each with variance 1."""
    return whiten(corpus_table(spark, folder, "embeddings"), components=32)


PAGE_RULES = (
    Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored page may be used, by the rules for its address and those of its aliases."""
    return judge_pages(corpus_table(spark, folder, "pages"), PAGE_RULES)
