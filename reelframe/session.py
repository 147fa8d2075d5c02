"""SparkSession setup with the configuration that the library's query plans are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and change batches run more distinct stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods over this size, which wide record tables can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("reelframe")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark SQL setting for actions run inside the ``with`` block."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)
