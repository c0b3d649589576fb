"""Wall-clock arithmetic on `timestamp_ntz`.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and shift
timestamps that fall in a DST gap; `window` drops null timestamps. These helpers do neither.
Timezone-aware timestamps are treated as UTC wall-clock time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import ColumnOrName, as_column

# Durations in seconds.
MINUTE = 60
TEN_MINUTES = 10 * MINUTE
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_timestamp_ltz(time: ColumnOrName) -> Column:
    """Check whether a column is `timestamp_ltz`. Evaluated at planning time, not per row."""
    return F.typeof(time) == "timestamp"


def wall_clock(time: ColumnOrName) -> Column:
    """Convert `timestamp_ltz` to `timestamp_ntz` in UTC, leaving `timestamp_ntz` unchanged."""
    time = as_column(time)
    elapsed = F.unix_micros(time.cast("timestamp")) * F.expr("INTERVAL 1 MICROSECOND")
    return F.when(is_timestamp_ltz(time), timestamp_ntz_lit(EPOCH) + elapsed).otherwise(
        time.cast("timestamp_ntz")
    )


def cast_timestamps_to_ntz(df: DataFrame) -> DataFrame:
    casts = {
        name: wall_clock(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    return df.withColumns(casts) if casts else df


def ntz_to_utc_timestamp(time: ColumnOrName) -> Column:
    """Convert `timestamp_ntz` to `timestamp_ltz`, interpreting it as UTC."""
    return F.timestamp_micros(micros_between(timestamp_ntz_lit(EPOCH), time))


def seconds_interval(seconds: int | Column) -> Column:
    return F.lit(seconds).cast("interval second")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from `start` to `end`, truncated to whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    elapsed = as_column(end) - as_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))


def time_bucket_index(time: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `time`, counted from `datetime.min`."""
    return F.call_function(
        "div",
        as_column(time) - timestamp_ntz_lit(datetime.min),
        seconds_interval(seconds),
    )


def floor_time(time: ColumnOrName, seconds: int) -> Column:
    """Round `time` down to the start of its fixed-width bucket, preserving nulls."""
    return timestamp_ntz_lit(datetime.min) + seconds_interval(
        time_bucket_index(time, seconds) * seconds
    )


def half_hour(time: ColumnOrName = "received_at") -> Column:
    """Round down to the start of the half-hour window, e.g. 17:43 to 17:30."""
    return floor_time(wall_clock(time), HALF_HOUR)


def iso_text(time: ColumnOrName) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS`, adding six fractional digits if the fraction is nonzero.

    `timestamp_ltz` values are formatted in UTC with a `+00:00` suffix.
    """
    text = F.replace(wall_clock(time).cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    return F.concat(padded, F.when(is_timestamp_ltz(time), "+00:00").otherwise(""))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as `timestamp_ntz`; null unless it has a valid date and time."""
    text = as_column(text)
    return F.when(
        text.rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"), text.try_cast("timestamp_ntz")
    )
