"""Fixed-size fingerprints for comparing sets without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_fingerprint(*columns: str) -> Column:
    """Aggregate already distinct rows into a row count and an order-independent 128-bit digest."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, "a") from ("a", null).
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.struct(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit("low"), *hash_inputs)).alias("low"),
        F.bit_xor(F.xxhash64(F.lit("high"), *reversed(hash_inputs))).alias("high"),
    )
