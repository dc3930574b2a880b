"""Reader for the Parquet tables in a corpus directory.

``documents`` has doc_id, text, source and n_chars, ``labels`` has doc_id and toxic, ``pages`` has
page_id, url and html, and ``benchmark`` has item_id and text. Any table may have extra columns.
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
