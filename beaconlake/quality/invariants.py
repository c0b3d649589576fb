"""Invariant checks for silver and gold, to run after a refresh or a manual repair."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.lake import Lake
from beaconlake.operators.totals import sum_by_key, union_by_name
from beaconlake.plans.gold import METRIC_KEY, SSID_WINDOW_KEY, has_twins, with_window
from beaconlake.plans.silver import STATIONS


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return `checked_rows` and `violations` per `rule`. A null result counts as a violation."""
    violations = (
        F.count_if(~rule.eqNullSafe(True)).alias(name) for name, rule in rules.items()
    )
    totals = df.agg(F.count("*").alias("checked_rows"), *violations)
    by_rule = totals.unpivot("checked_rows", list(rules), "rule", "violations")
    return by_rule.select("rule", "checked_rows", "violations")


def layer_invariants(spark: SparkSession, source: str) -> DataFrame:
    """Count rows that violate a silver or gold invariant, or show gold lagging behind silver."""
    lake = Lake(spark, source, published=True)
    networks, gold = lake.stored_networks_and_metrics()
    network_rules = {
        "network_signal_is_valid": radio.valid_rssi(),
        "network_address_is_canonical": F.col("bssid") == radio.trim_and_upper("bssid"),
        "network_name_is_trimmed": F.col("ssid").eqNullSafe(radio.network_name("ssid")),
    }
    station_rules = {
        "station_signal_is_valid": radio.valid_rssi(),
        "station_address_is_canonical": F.col("mac") == radio.trim_and_upper("mac"),
        "station_is_not_broadcast": ~STATIONS.is_broadcast(),
    }
    gold_rules = {
        "gold_mean_is_within_extremes": F.col("avg_rssi").between(
            gold.min_rssi, gold.max_rssi
        ),
        "gold_flag_matches_twin_count": F.col("is_suspicious")
        == has_twins("ssid_bssid_count"),
        "gold_counts_visible_twins": all_not_null("ssid_bssid_count")
        == all_not_null(*SSID_WINDOW_KEY),
    }
    group_counts = sum_by_key(
        METRIC_KEY,
        with_window(networks).select(*METRIC_KEY, F.lit(1).alias("silver_rows")),
        gold.select(*METRIC_KEY, F.lit(1).alias("gold_rows"), "scan_count"),
    )
    group_rules = {
        "gold_has_one_row_per_group": F.col("gold_rows") == 1,
        "gold_counts_every_silver_row": F.col("scan_count") == F.col("silver_rows"),
    }
    return union_by_name(
        check_rules(networks, network_rules),
        check_rules(lake.stations, station_rules),
        check_rules(gold, gold_rules),
        check_rules(group_counts, group_rules),
    )
