"""The stored corpus tables, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_path, table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_path(spark, table_path(folder, name), SCHEMAS[name])
