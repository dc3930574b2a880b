"""Convert raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage reads the previous stage's output from a Parquet table in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import new_output_path, stage_as_parquet
from podiumcast.llm import bpe
from podiumcast.llm.boilerplate import drop_boilerplate
from podiumcast.llm.decontamination import drop_contaminated
from podiumcast.llm.quality import drop_low_quality
from podiumcast.llm.queries import round_trip_digests
from podiumcast.llm.simhash import drop_near_duplicates
from podiumcast.llm.tables import read_corpus_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines within each ``source`` and update ``n_chars``. No rows are dropped."""
    cleaned_df = drop_boilerplate(
        docs.select("source", "text", F.struct("*").alias("row")), host="source"
    )
    n_chars = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as token ``ids``, with digests of the ids and decoded text. Null text has no ids."""
    return bpe.round_trip(docs, readable=False).select(
        "doc_id", *round_trip_digests(), "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = new_output_path(spark, "corpus")
    for stage_name, stage_fn in STAGES:
        docs = stage_as_parquet(
            stage_fn(spark, docs, sf_dir), f"{staging_dir}/{stage_name}"
        )
    return docs
