"""Shared column expressions, and helpers for adding columns without affecting unrelated ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import unique_column_name

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_REGEX = r"[^\x20\x09-\x0D]+"
WHITESPACE_REGEX = r"[\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def word_count() -> Column:
    return F.regexp_count(sanitized_text(), F.lit(WORD_REGEX)).cast("bigint")


def is_finite_vector(column_name: str) -> Column:
    """Check that an array is non-null with no null, NaN or infinite values. Never returns null."""
    all_finite = F.forall(
        column_name, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))


def map_lookup(mapping: Mapping, key: Column, default: object) -> Column:
    """Look up `key` in a small mapping, returning `default` for missing or null keys."""
    if not mapping:
        return F.lit(default)
    literal_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(literal_map, key), F.lit(default))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    temp_column = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_column, struct)
    field_names = struct_df.schema[temp_column].dataType.fieldNames()
    return struct_df.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)
