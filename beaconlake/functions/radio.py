"""Validation rules for WiFi readings, and SSID and MAC address normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beaconlake.functions import ColumnOrName, as_column

# Valid RSSI range in dBm, inclusive.
MIN_RSSI = -120
MAX_RSSI = 0
# Destination address of broadcast frames; it does not identify a device.
BROADCAST_MAC = "FF:FF:FF:FF:FF:FF"
# Encryption value that sensors report for an unencrypted network.
OPEN = "OPEN"
# Channels of the 2.4 GHz band.
CHANNELS = range(1, 15)
# Values of the second hex digit that mark a locally administered (randomized) unicast address.
RANDOMIZED_DIGITS = ("2", "6", "A", "E")
# Digits and Cyrillic letters, mapped to the Latin letters they resemble.
HOMOGLYPHS = ("01аеорсхі", "olaeopcxi")


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Whitespace-only strings pass."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def has_address_and_timestamp(address_col: str) -> Column:
    """Check that a reading has a non-empty address and a non-null `received_at`."""
    return is_non_empty(address_col) & F.col("received_at").isNotNull()


def valid_rssi() -> Column:
    return F.col("rssi").isNotNull() & F.col("rssi").between(MIN_RSSI, MAX_RSSI)


def is_measured_rssi() -> Column:
    """Check that RSSI is strictly within range. Sensors report the boundary values on a glitch."""
    return F.col("rssi").between(MIN_RSSI + 1, MAX_RSSI - 1)


def valid_channel() -> Column:
    return F.col("channel").between(CHANNELS[0], CHANNELS[-1])


def trim_and_upper(text: ColumnOrName) -> Column:
    """Normalize an address or encryption type by trimming spaces and uppercasing."""
    return F.upper(F.trim(text))


def network_name(ssid: ColumnOrName) -> Column:
    """Return the trimmed SSID with its case preserved, or null for a hidden network."""
    return F.nullif(F.trim(ssid), F.lit(""))


def normalize_ssid(ssid: ColumnOrName) -> Column:
    """Lowercase an SSID, replace homoglyphs and strip non-alphanumerics to match look-alikes."""
    cleaned = F.regexp_replace(
        F.translate(F.lower(ssid), *HOMOGLYPHS), r"[^\p{L}\p{N}]", ""
    )
    return F.coalesce(F.nullif(cleaned, F.lit("")), ssid)


def maker(address: ColumnOrName) -> Column:
    """Return the vendor prefix (OUI): the first three octets of a canonical MAC address."""
    return F.substring(address, 1, 8)


def is_randomized(address: ColumnOrName) -> Column:
    return F.substring(address, 2, 1).isin(*RANDOMIZED_DIGITS)


def is_secured(encryption: ColumnOrName = "encryption") -> Column:
    encryption = as_column(encryption)
    return encryption.startswith("WEP") | encryption.startswith("WPA")


def channel_bit(channel: ColumnOrName = "channel") -> Column:
    """Encode a valid channel as one bit, so `bit_or` can aggregate channels into an int bitmask."""
    return F.call_function("shiftleft", F.lit(1), as_column(channel))


def decode_channel_mask(mask: ColumnOrName) -> Column:
    """Return the channels set in the bitmask, in ascending order."""
    return F.filter(
        F.lit(list(CHANNELS)), lambda channel: F.bit_get(mask, channel) == 1
    )


def rssi_desc_order() -> list[Column]:
    """Return a sort order by descending RSSI, with `id` as a deterministic tiebreaker."""
    return [F.desc("rssi"), F.asc("id")]


def weakness() -> Column:
    """Return negated RSSI, a struct sort key that makes `min` select the strongest signal."""
    return (-F.col("rssi")).alias("weakness")


def strongest(value: ColumnOrName) -> Column:
    """Aggregate to the `value` of the reading that ranks first by `rssi_desc_order`."""
    return F.min_by(value, F.struct(weakness(), "id"))


def signal_aggregates() -> list[Column]:
    """Return the RSSI aggregates shared by all metrics tables."""
    return [
        F.round(F.avg("rssi"), 2).alias("avg_rssi"),
        F.min("rssi").alias("min_rssi"),
        F.max("rssi").alias("max_rssi"),
    ]
