"""Unsupervised anomaly scoring per access point and half-hour window.

Each window is compared with the access point's other windows. Since attackers often have no
history, it is also compared with the sensor's baseline: RSSI, new BSSID count and SSID usage.

Every score is a surprisal in nats: 0 is normal, and each increase of 2.3 is ten times less likely.
This common scale allows the scores to be summed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.lake import Lake, located_scans
from beaconlake.operators.joins import skew_aware_join, with_group_aggregates
from beaconlake.plans.gold import with_window
from beaconlake.plans.silver import NETWORKS
from beaconlake.sources.scratch import materialize

# Prior standard deviation of RSSI, which applies until there is enough history.
PRIOR_SPREAD_DB = 4
PRIOR_WINDOWS = 3
DEGREES_OF_FREEDOM = 4
SCORE_COMPONENTS = ("signal", "channel", "presence", "place", "flood", "name")

SENSOR_WINDOW_KEYS = ["device_id", "window_start"]
SENSOR_SSID_KEYS = ["device_id", "ssid"]


def aggregate_link_windows(networks: DataFrame, scans: DataFrame) -> DataFrame:
    """Aggregate readings per link (sensor and access point pair) and window.

    `heard` counts the scans that detected the access point, out of the sensor's total `scans`.
    All link aggregates share one shuffle. A link has about one row per scan of its sensor.
    """
    windowed_scans = with_group_aggregates(
        with_window(located_scans(scans)).drop("received_at"),
        SENSOR_WINDOW_KEYS,
        F.count("*").alias("scans"),
    )
    by_link = Window.partitionBy("device_id", "bssid")
    return (
        skew_aware_join(
            networks.filter(radio.is_non_empty("bssid")), windowed_scans, ["scan_id"]
        )
        .repartition("device_id", "bssid")
        .groupBy("device_id", "bssid", "window_start", "scans")
        .agg(
            F.count_distinct("scan_id").alias("heard"),
            F.avg(F.when(radio.is_measured_rssi(), F.col("rssi"))).alias("rssi"),
            F.bit_or(F.when(radio.valid_channel(), radio.channel_bit())).alias(
                "channels"
            ),
            radio.normalize_ssid(F.max("ssid")).alias("ssid"),
            (F.min("ssid") < F.max("ssid")).alias("switches_names"),
            F.bool_or("is_open_network").alias("is_open"),
        )
        .withColumn("others", F.count("*").over(by_link) - 1)
        .withColumn(
            "is_new", F.col("window_start") == F.min("window_start").over(by_link)
        )
    )


def score_windows(links: DataFrame) -> DataFrame:
    """Score each access point and window from the output of `aggregate_link_windows`.

    Per-sensor components take their maximum across sensors. `anomaly_score` is the sum of the
    components, corrected for multiple testing over the access point's windows. `main_aspect` names
    the highest component, and is null if nothing is anomalous.
    """
    links_with_stats = skew_aware_join(
        links, _sensor_window_stats(links), SENSOR_WINDOW_KEYS
    )
    sensor_scores = skew_aware_join(
        links_with_stats, _dominant_access_points(links), SENSOR_SSID_KEYS, "left"
    ).select(
        "bssid",
        "window_start",
        "rssi",
        "others",
        F.coalesce(_signal_surprisal(), _high_rssi_surprisal()).alias("signal"),
        _channel_surprisal().alias("channel"),
        _presence_surprisal().alias("presence"),
        F.when(F.col("is_new"), F.col("flood")).alias("flood"),
        F.greatest(
            _ssid_surprisal(), F.when(F.col("switches_names"), F.col("lure"))
        ).alias("name"),
    )
    window_scores = sensor_scores.groupBy("bssid", "window_start").agg(
        F.count("*").alias("sensor_count"),
        *(
            F.zeroifnull(F.max(name)).alias(f"{name}_score")
            for name in SCORE_COMPONENTS
            if name != "place"
        ),
        F.max_by("others", F.struct("rssi", "others")).alias("familiarity"),
    )
    # A location is anomalous if the sensor with the strongest RSSI rarely detects the access point.
    num_windows = F.count("*").over(Window.partitionBy("bssid"))
    place_score = F.log(num_windows / (F.col("familiarity") + 1))
    scores = [F.col(f"{name}_score") for name in SCORE_COMPONENTS]
    top_index = F.array_position(F.array(*scores), F.greatest(*scores)).cast("int")
    main_aspect = F.when(
        F.col("anomaly_score") > 0,
        F.element_at(F.lit(list(SCORE_COMPONENTS)), top_index),
    )
    return (
        window_scores.withColumn("place_score", place_score)
        .drop("familiarity")
        .withColumn(
            "anomaly_score", _correct_for_multiple_tests(sum(scores), num_windows)
        )
        .withColumn("main_aspect", main_aspect)
    )


def _correct_for_multiple_tests(surprisal: Column, num_tests: Column) -> Column:
    """Adjust a surprisal by dividing the odds against the event by the number of tests."""
    correction_factor = 1 + (1 - 1 / num_tests) * F.expm1(-surprisal)
    return F.greatest(surprisal + F.log(correction_factor), F.lit(0.0))


def _sensor_window_stats(links: DataFrame) -> DataFrame:
    """Compute the `flood` surprisal and the sensor's baseline statistics per sensor and window.

    `lure` is the surprisal, at that sensor, of an access point switching SSIDs within a window.
    The new BSSID count is assumed to have the variance of a geometric distribution. Every BSSID is
    new in a sensor's first window, so that window is excluded from the flood score and baseline.
    """
    by_sensor = Window.partitionBy("device_id")
    window_stats = links.groupBy(SENSOR_WINDOW_KEYS).agg(
        F.count_if("is_new").alias("new"),
        F.count("*").alias("links"),
        F.count_if("switches_names").alias("lures"),
        F.avg("rssi").alias("level"),
        F.avg(F.col("rssi") ** 2).alias("square"),
    )
    new_count = F.when(
        F.col("window_start") > F.min("window_start").over(by_sensor), F.col("new")
    )
    # Use a geometric mean so that earlier floods do not inflate the baseline.
    baseline = F.exp(F.avg(F.log1p("new")).over(by_sensor))
    excess = F.greatest(F.col("new") - baseline, F.lit(0))
    return window_stats.withColumn("new", new_count).select(
        *SENSOR_WINDOW_KEYS,
        _student_t_surprisal(excess**2 / (baseline * (baseline + 1))).alias("flood"),
        F.log(
            F.try_divide(F.sum("links").over(by_sensor), F.sum("lures").over(by_sensor))
        ).alias("lure"),
        F.avg("level").over(by_sensor).alias("usual_rssi"),
        (F.avg("square").over(by_sensor) - F.avg("level").over(by_sensor) ** 2).alias(
            "usual_variance"
        ),
    )


def _dominant_access_points(links: DataFrame) -> DataFrame:
    """Return the access point seen in the most windows per sensor and SSID, as `incumbent`."""
    grouped = links.filter(all_not_null("ssid")).groupBy(*SENSOR_SSID_KEYS, "bssid")
    window_counts = grouped.agg(
        F.count("*").alias("windows"), F.count_if("is_open").alias("open")
    )
    candidate = F.struct(
        "windows", "bssid", (2 * F.col("open") > F.col("windows")).alias("is_open")
    )
    return window_counts.groupBy(SENSOR_SSID_KEYS).agg(
        F.max(candidate).alias("incumbent")
    )


def _leave_one_out_sum(value: Column) -> Column:
    """Sum over the link's other windows, so that an outlier is excluded from its own baseline."""
    return F.sum(value).over(Window.partitionBy("device_id", "bssid")) - value


def _student_t_surprisal(t_squared: Column) -> Column:
    """Return the Student's t surprisal. Heavy tails keep any one component from dominating."""
    return (DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(t_squared / DEGREES_OF_FREEDOM)


def _signal_surprisal() -> Column:
    """Score the RSSI deviation from the link's other windows, or return null if it has none."""
    rssi = F.col("rssi")
    sample_size = _leave_one_out_sum(rssi.isNotNull().cast("int"))
    mean = F.try_divide(_leave_one_out_sum(rssi), sample_size)
    sum_of_squares = _leave_one_out_sum(rssi * rssi) - sample_size * mean**2
    variance = (sum_of_squares + PRIOR_WINDOWS * PRIOR_SPREAD_DB**2) / (
        sample_size - 1 + PRIOR_WINDOWS
    )
    return _student_t_surprisal(
        (rssi - mean) ** 2 / variance * sample_size / (sample_size + 1)
    )


def _high_rssi_surprisal() -> Column:
    """Score how far the RSSI exceeds the sensor's baseline."""
    excess = F.greatest(F.col("rssi") - F.col("usual_rssi"), F.lit(0))
    return _student_t_surprisal(
        excess**2 / (F.col("usual_variance") + PRIOR_SPREAD_DB**2)
    )


def _channel_surprisal() -> Column:
    """Score the window's rarest channel by its frequency in the link's other windows."""
    channel_flags = [
        F.bit_get("channels", F.lit(channel)) for channel in radio.CHANNELS
    ]
    min_count = F.least(
        *(
            F.when(is_used == 1, _leave_one_out_sum(is_used))
            for is_used in channel_flags
        )
    )
    return F.log((F.col("others") + 1) / (min_count + 1))


def _presence_surprisal() -> Column:
    """Score the number of detections in the sensor's scans by its binomial likelihood.

    The score is discounted when the baseline rate comes from few scans, and is 0 with no history.
    """
    detections, scans = F.col("heard"), F.col("scans")
    baseline_scans = _leave_one_out_sum(scans)
    baseline_rate = (_leave_one_out_sum(detections) + 1) / (baseline_scans + 2)
    deviance = sum(
        F.zeroifnull(count * F.log(count / (scans * rate)))
        for count, rate in (
            (detections, baseline_rate),
            (scans - detections, 1 - baseline_rate),
        )
    )
    return F.greatest(deviance, F.lit(0.0)) * baseline_scans / (baseline_scans + scans)


def _ssid_surprisal() -> Column:
    """Score how much more often the sensor sees the SSID from a dissimilar dominant access point.

    Access points with the same vendor and open/secured status are not scored, since adding those
    is normal network expansion.
    """
    matches_dominant_ap = (radio.maker("bssid") == radio.maker("incumbent.bssid")) & (
        F.col("is_open") == F.col("incumbent.is_open")
    )
    odds = F.col("incumbent.windows") / (F.col("others") + 1)
    return F.when(~matches_dominant_ap, F.log(F.greatest(odds, F.lit(1))))


def ap_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score access points per half hour for anomalous behaviour, BSSID floods and SSID spoofing."""
    lake = Lake(spark, source, published=False)
    networks = NETWORKS.clean_in_place(lake.raw(NETWORKS.bronze))
    return score_windows(materialize(aggregate_link_windows(networks, lake.scans)))
