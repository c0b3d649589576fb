"""Row counts and column profiles for the raw tables, which have no declared constraints."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.sources.inputs import BRONZE_TABLES, read_bronze


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus string padding and length stats.

    The table is read once. Value frequencies are computed per column first, so the remaining
    expressions are evaluated once per distinct value.
    """
    fields_by_type = {
        data_type: f"as_{data_type}" for _, data_type in [("", "string"), *df.dtypes]
    }

    def to_struct(name: str, data_type: str, value: Column) -> Column:
        values = (
            (value if field_type == data_type else F.lit(None))
            .cast(field_type)
            .alias(field_name)
            for field_type, field_name in fields_by_type.items()
        )
        return F.struct(F.lit(name).alias("column_name"), *values)

    unpivoted = df.select(
        F.inline(F.array(*(to_struct(n, t, F.col(n)) for n, t in df.dtypes)))
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    # Add a null with a count of zero for each column so that empty tables are also profiled.
    null_rows = F.inline(F.array(*(to_struct(n, t, F.lit(None)) for n, t in df.dtypes)))
    value_counts = value_counts.union(
        df.sparkSession.range(1).select(null_rows, F.lit(0))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    has_value = reduce(or_, map(F.isnotnull, fields_by_type.values()))
    is_string = F.col("column_name").isin([n for n, t in df.dtypes if t == "string"])
    text = F.col("as_string")
    trimmed = F.trim("as_string")
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(~has_value).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.when(is_string, count_rows_where(trimmed == "")).alias("blank_count"),
        F.when(is_string, count_rows_where((trimmed != "") & (trimmed != text))).alias(
            "padded_count"
        ),
        F.max(F.length(text)).alias("max_length"),
    )


def bronze_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count readings with a `scan_id` and scans with a `device_id`, as a one-row sanity check."""
    bronze = read_bronze(spark, source)
    filtered_tables = {
        "networks_table_count": bronze.networks.filter(all_not_null("scan_id")),
        "scans_table_count": bronze.scans.filter(all_not_null("device_id")),
        "stations_table_count": bronze.stations.filter(all_not_null("scan_id")),
    }
    labeled_dfs = (
        df.select(F.lit(name).alias("table")) for name, df in filtered_tables.items()
    )
    counts = (
        F.count_if(F.col("table") == name).alias(name) for name in filtered_tables
    )
    return reduce(DataFrame.union, labeled_dfs).agg(*counts)


def bronze_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the three raw tables, including duplicate rows."""
    profiles = (
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(BRONZE_TABLES, read_bronze(spark, source))
    )
    return reduce(DataFrame.union, profiles)
