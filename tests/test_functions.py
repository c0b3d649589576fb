from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from beaconlake.functions import clock, radio
from beaconlake.functions.hashing import set_fingerprint
from beaconlake.functions.json_text import is_json_object, is_json_object_array
from tests.comparison import collect_rows
from tests.rows import at, make_df


def evaluate(spark, column_fn, data_type, values) -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_rows(df.select("value", column_fn("value"))))


def test_half_hour_floors_wall_clock_time(spark):
    expected = {
        at("09:44:10"): at("09:30"),
        at("09:29:59.999999"): at("09:00"),
        at("09:30"): at("09:30"),
        at("02:40", day=9): at("02:30", day=9),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 30),
        None: None,
    }
    assert evaluate(spark, clock.half_hour, "timestamp_ntz", expected) == expected


def test_iso_text_matches_python_isoformat(spark):
    times = [at("02:40", day=9), at("12:00:00.120"), at("12:00:00.000001")]
    assert evaluate(spark, clock.iso_text, "timestamp_ntz", times) == {
        t: t.isoformat() for t in times
    }


def test_parse_iso_requires_valid_date_and_time(spark):
    expected = {
        "2025-03-09T02:40:00": at("02:40", day=9),
        "2025-03-10T12:00:00.5": at("12:00:00.500"),
        "2025-02-30T12:00:00": None,
        "2025": None,
        "now": None,
    }
    assert evaluate(spark, clock.parse_iso, "string", expected) == expected


def test_timestamp_ntz_lit_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="wall-clock"):
        clock.timestamp_ntz_lit(datetime(2025, 3, 10, tzinfo=timezone.utc))


def test_network_name_trims_only_spaces(spark):
    expected = {
        " a b ": "a b",
        "\ta\u00a0": "\ta\u00a0",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, radio.network_name, "string", expected) == expected


def test_json_checks_accept_only_well_formed_objects_and_object_arrays(spark):
    # Synthetic payloads, most of them intentionally invalid.
    objects = ["{}", ' {"a": [1]}\n']
    arrays = ["[]", '[{}, {"a": 1}]']
    invalid = [
        "",
        "null",
        "1",
        '{"a": 1',
        "{} x",
        "{},{}",
        "{'a': 1}",
        "[{}",
        "[{},]",
        "[1]",
        "[null]",
    ]
    invalid += ["[[]]", "[] []", '{}],"seal":1}', '{"a": NaN}', None]
    texts = objects + arrays + invalid
    assert evaluate(spark, is_json_object, "string", texts) == {
        t: t in objects for t in texts
    }
    assert evaluate(spark, is_json_object_array, "string", texts) == {
        t: t in arrays for t in texts
    }


def test_set_fingerprint_ignores_row_order_but_not_null_position(spark):
    rows = [
        (1, "a", None),
        (1, "b", "c"),
        (2, "b", "c"),
        (2, "a", None),
        (3, None, "a"),
        (3, "b", "c"),
    ]
    by_owner = make_df(spark, "owner int, x string, y string", rows).groupBy("owner")
    by_fingerprint = by_owner.agg(set_fingerprint("x", "y").alias("kind")).groupBy(
        "kind"
    )
    owners = by_fingerprint.agg(F.sort_array(F.collect_list("owner")).alias("owners"))
    assert collect_rows(owners, "owners") == [([1, 2],), ([3],)]
