"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(COLUMNS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
