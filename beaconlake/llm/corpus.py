"""Read corpus tables stored at `<folder>/<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.sources.inputs import input_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, table))


def in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, where `of` is the number of folds.

    Uses the CRC-32 of the id cast to a string. Returns null for a null id.
    """
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
