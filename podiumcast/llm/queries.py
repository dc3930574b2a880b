"""Corpus jobs, one per operator, that each return one result row per document or page."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.execution import new_output_path, stage_as_parquet
from podiumcast.llm import bpe, quality
from podiumcast.llm.boilerplate import drop_boilerplate, html_to_text
from podiumcast.llm.decontamination import flag_contaminated
from podiumcast.llm.katz import ORDER, fit_katz
from podiumcast.llm.katz_scoring import score_texts
from podiumcast.llm.pseudonyms import pseudonymize
from podiumcast.llm.simhash import find_near_duplicates
from podiumcast.llm.tables import read_corpus_table
from podiumcast.llm.token_files import read_token_files, write_token_files
from podiumcast.llm.toxicity import fit_toxicity, score_toxicity
from podiumcast.llm.url_filter import filter_urls
from podiumcast.llm.urls import url_host

SECRET_SETTING = "spark.podiumcast.pseudonyms.secret"
END_ID = 1
TOXIC_FROM = 0.3
# Curated URL rules as (host, path prefix, verdict).
LISTED_URLS = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the session's ``SECRET_SETTING`` as the key."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{SECRET_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, secret or "public")
    return pseudonymized.select(
        "doc_id", "text", F.size("pseudonym_kinds").cast("long").alias("n_pseudonyms")
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read them back and checksum each document."""
    output_path = output_dir or new_output_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_path, END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "packed_bytes"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated list or rules mined from the URLs that the list matches."""
    curated_rules = spark.createDataFrame(
        LISTED_URLS, "host string, path string, verdict string"
    )
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), curated_rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, even with some words changed."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text and drop lines that are frequent across pages of the same host."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        html_to_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate(stage_as_parquet(pages))


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order: int = ORDER,
) -> DataFrame:
    """Score every document with a Katz model trained on 90% of the corpus and with a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = fit_katz(docs.filter(~held_out), output_dir, order)
    n_train_tokens = model.grams(1).select(F.sum("count")).first()[0] or 0
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, a too-short-or-repetitive flag and the rule cascade's verdict."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), measures=measures
    )
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    passes_all_rules = ~base_failed & F.col("kept")
    return evaluated.select(
        "doc_id",
        *measures,
        base_failed.alias("base_failed"),
        passes_all_rules.alias("kept"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparison with the tokenizers library."""
    round_tripped = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), readable=False
    )
    return round_tripped.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by ``doc_id`` hash, which is stable as the corpus grows. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
