"""SparkSession factory with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Adaptive query execution sizes shuffle partitions, broadcasts join sides that are
    # small at runtime, and splits partitions skewed by very large customers.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # The jobs repeat the same stages; this lets them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An amount that overflows must fail the job, not wrap around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("revspan").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
