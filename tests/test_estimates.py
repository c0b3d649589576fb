"""Tests comparing approximate aggregations with exact counts."""

import math

import pytest

from beaconlake.estimates.distinct_counts import approx_ssid_bssid_counts
from beaconlake.estimates.distributions import MAX_TRACKED_SSIDS, approx_frequent_ssids
from tests.comparison import collect_rows, fetch_sql_rows
from tests.rows import at, network, scan, make_station_row


@pytest.fixture(scope="module")
def crowded(source_with):
    """Create a source with more distinct SSIDs and addresses than any sketch can track exactly."""
    count = 12 * MAX_TRACKED_SSIDS

    def make_ssid(n):
        return f"rare {n}" if n % 3 else f"chain {count // (n + 1)}"

    return source_with(
        bronze_scans=[scan(n, f"sensor {n}") for n in range(2)],
        bronze_networks=[
            network(n, ssid=make_ssid(n), bssid=str(n)) for n in range(count)
        ],
        bronze_stations=[
            make_station_row(
                n, n % 2, str(n // 2), received_at=at("12:00", (1, 2, 3, 4, 7)[n % 5])
            )
            for n in range(count)
        ],
    )


@pytest.fixture(params=["awkward", "crowded"])
def source(request):
    return request.getfixturevalue(request.param)


def test_bssid_counts_are_within_tolerance_and_multi_bssid_flag_is_exact(spark, source):
    exact_counts = fetch_sql_rows(
        """
        SELECT ssid, window_start, count(*), count(DISTINCT bssid) FROM networks_windowed
        WHERE ssid IS NOT NULL AND window_start IS NOT NULL GROUP BY ALL
        """,
        source,
    )
    assert collect_rows(approx_ssid_bssid_counts(spark, source)) == [
        (*group, pytest.approx(count, rel=0.05), count > 1)
        for *group, count in exact_counts
    ]


def test_includes_all_frequent_ssids_and_excludes_rare_ssids(spark, source):
    query = "SELECT ssid, count(*) FROM silver_networks WHERE ssid IS NOT NULL GROUP BY ssid"
    exact_counts = dict(fetch_sql_rows(query, source))
    total = sum(exact_counts.values())
    estimates = collect_rows(approx_frequent_ssids(spark, source))

    assert {ssid for ssid, count in exact_counts.items() if count >= total / 500} <= {
        r[0] for r in estimates
    }
    for ssid, estimate, reported_total in estimates:
        assert exact_counts[ssid] >= total / 1000 and reported_total == total
        assert abs(estimate - exact_counts[ssid]) <= math.ceil(total / 1000)
