"""SparkSession helpers for standalone use. All library functions also work with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share most of their generated code, which the default-sized cache evicts between reports.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. ``conf_overrides`` and spark-submit settings override the defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    conf_pairs = list((conf_overrides or {}).items())
    # spark-submit settings are only readable after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(conf_pairs))
    conf = SparkConf().setAll(conf_pairs)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, object]
) -> SparkSession:
    """Clone the session and apply ``conf_overrides``, leaving the original session's config unchanged."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    # Unlike conf.set, this also accepts configs set by the builder that cannot be modified at runtime.
    conf = session._jsparkSession.sessionState().conf()
    for key, value in (inherited_conf | dict(conf_overrides)).items():
        conf.setConfString(key, str(value))
    return session
