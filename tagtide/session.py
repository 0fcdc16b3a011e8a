"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing each column's call site slows plan construction, and streams build a plan per batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tagtide",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the UTC time zone and the Spark UI disabled. ``settings`` can override both.

    Results do not depend on the session time zone, so any other session also works.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_CONFIG_KEY, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_CONFIG_KEY, spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int:
    """Return the target task count for a wide stage: the greater of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONFIG_KEY)),
        spark.sparkContext.defaultParallelism,
    )
