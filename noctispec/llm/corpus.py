"""Reader for a corpus directory, which holds one Parquet table per input type, named ``TABLE.parquet``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its rows and columns."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
