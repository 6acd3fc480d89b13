"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

# Defaults that the cluster config or spark-submit can override. Streaming state scales with the
# vocabulary or the business table, so store it on disk rather than on the executor heap.
RECOMMENDED_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "starsift") -> SparkSession:
    """Get or create a SparkSession and apply any recommended settings not set in SparkConf."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
