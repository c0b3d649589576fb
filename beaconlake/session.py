"""Create a Spark session with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def start_session(
    app_name: str = "beaconlake", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `options` and spark-submit values override `RECOMMENDED_CONFIG`."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=options or {}).getOrCreate()
    )
    existing_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONFIG.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_options(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return Spark options for local mode, where per-stage overhead dominates the run time."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # Split even small files across all cores.
        "spark.sql.files.openCostInBytes": "256k",
        # Compile generated code once and reuse it across jobs and micro-batches.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
