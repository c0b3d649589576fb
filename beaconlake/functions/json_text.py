"""Strict JSON parsing.

By default, `from_json` accepts single quotes, ignores trailing content and coerces an object to a
single-element array. These helpers prevent a corrupt upload from being accepted as valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beaconlake.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_as(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON with an explicit schema. Fields of the wrong type become null; the rest load."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null."""
    return _parse_single_value(text, "struct<>").isNotNull()


def is_json_object_array(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON array of objects. Never returns null."""
    elements = _parse_single_value(text, "array<struct<>>")
    return F.coalesce(
        F.forall(elements, lambda element: element.isNotNull()), F.lit(False)
    )


def _parse_single_value(text: ColumnOrName, schema: str) -> Column:
    """Parse one JSON value, returning null on a schema mismatch or trailing content.

    The text is wrapped in an array inside an envelope whose last field is the text's checksum. The
    parser reaches that checksum with a one-element array only if the text is one complete value.
    """
    checksum = F.xxhash64(text)
    envelope = F.from_json(
        F.concat(
            F.lit('{"values":['),
            text,
            F.lit('],"seal":'),
            checksum.cast("string"),
            F.lit("}"),
        ),
        f"values array<{schema}>, seal bigint, damage string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["damage"].isNull() & (parsed["seal"] == checksum)
        return F.when(
            is_valid & (F.size(parsed["values"]) == 1), F.get(parsed["values"], 0)
        )

    # Binding the envelope to a lambda variable parses it once instead of once per field.
    return F.get(F.transform(F.array(envelope), unwrap), 0)
