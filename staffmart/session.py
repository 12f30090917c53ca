"""Spark session configuration for the CLI.

Library functions work with any session; none of these settings are required for correctness.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static settings that must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up checkpoints that no DataFrame references. Required for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Values from spark-submit or spark-defaults.conf take precedence over these defaults.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    app_name: str = "staffmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the defaults."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**_STARTUP_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    effective_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SETTINGS.items():
        if not effective_conf.contains(key):
            spark.conf.set(key, value)
    return spark
