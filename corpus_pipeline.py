"""From raw documents to packed training sequences, one stage per operator.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the stored tables, and
returns the documents it lets through; the last one returns the packed sequences with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefmatch.llm.line_dedup import remove_repeated_lines
from reliefmatch.llm.near_dedup import near_duplicates
from reliefmatch.llm.packing import pack_documents
from reliefmatch.llm.quality import score_quality, train_quality_model
from reliefmatch.llm.queries import copies_for_mix, piece_texts, with_sizes
from reliefmatch.llm.storage import stored
from reliefmatch.llm.tables import corpus_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SEQUENCE_WORDS = 2048


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    model = train_quality_model(docs, corpus_table(spark, folder, "labels"))
    return score_quality(docs, model, keep=COLUMNS).filter("score >= 0.5").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which nothing is left."""
    cleaned = remove_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    return cleaned.filter(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    dropped = near_duplicates(docs, words=5, percent=80).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes to its target; ``copy`` numbers the repeats."""
    copies = copies_for_mix(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    return (docs.join(copies.filter("copies > 0"), F.col("doc_id").eqNullSafe(F.col("id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*COLUMNS, "copy"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences; every piece comes with its part of the text."""
    one = F.concat_ws(":", F.col("doc_id").cast("string"), "copy", F.xxhash64("text"))
    docs = docs.withColumn("id", F.col("doc_id")).withColumn("doc_id", one)
    placed = pack_documents(with_sizes(docs), capacity=SEQUENCE_WORDS)
    return (placed.join(piece_texts(docs, SEQUENCE_WORDS, keep=("id", "copy")), ["doc_id", "piece"])
            .select(F.col("id").alias("doc_id"), "copy", "piece", "n_words", "sequence_id", "start", "text"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read back by the next stage."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
