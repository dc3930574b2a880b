"""SparkSession setup with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries never drop late rows, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs that fit several models repeat more stages than the default 100-entry codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each application runs a single session, so per-session class loader isolation is unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended defaults."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.config(conf=conf).appName("podiumcast").getOrCreate()
