"""Build and configure a Spark session tuned for the warehouse."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy INT96 encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "64k",
    # Without its native library, Hadoop forks a process to set permissions on every local file it creates.
    # The next two settings disable checksum files and make each fork cheaper.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.defaultJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
    ),
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is given and on the submitted master otherwise.

    The library produces the same results in any session; these settings only affect performance.
    """
    builder = SparkSession.builder.appName("tillhouse").config(map=SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(
                "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
            )
            .config(map=LOCAL_SETTINGS)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
