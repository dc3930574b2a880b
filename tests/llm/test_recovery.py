"""Tests that corpus job results can be recomputed after all executor state is lost."""

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from podiumcast.llm import queries

JOBS = [
    queries.token_file_digests,
    queries.near_duplicate_groups,
    queries.url_verdicts,
    queries.benchmark_contamination,
    queries.pages_without_boilerplate,
    queries.language_model_scores,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_recovers_from_shared_storage_after_executor_loss(spark, sample, job):
    result_df = job(spark, sample)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert expected and sorted(result_df.collect()) == expected
