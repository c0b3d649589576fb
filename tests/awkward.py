"""Synthetic raw tables with deliberately dirty data for edge case tests.

Values have low cardinality, so ties, duplicates, nulls and boundary values are common.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.rows import at

ID_BASES = [-5000, 0, 0, 10**9, 10**11, 5 * 10**18]
SENSORS = ["hall", "hall", "hall", "Hall", "lab", "lab", "yard", "", None]
SSIDS = [
    *(
        "cafe",
        "cafe",
        " cafe ",
        "Cafe",
        "caffe",
        "café",
        "cafe\t",
        "cafe\u00a0",
        "acfe",
    ),
    *("x", "y", "Ａ", "😀", "É", "é", 'a,"b"\\\n', "", "  ", None),
]
ADDRESSES = [
    *(f"A{digit}:BB:CC:00:00:0{digit}" for digit in "01235AE"),
    *(
        "a0:bb:cc:00:00:00",
        " A1:BB:CC:00:00:01 ",
        "A0-BB-CC-00-00-00",
        "A0:BB:CC:11:11:11",
        "A",
    ),
    *("FF:FF:FF:FF:FF:FF", " ff:ff:ff:ff:ff:ff", "", "  ", None),
]
RSSI_VALUES = [-121, -120, -80, -80, -70, -70, -61, -60, -60, -50, -50, 0, 1, None]
CHANNELS = [1, 1, 2, 3, 5, 6, 6, 11, 14, 0, 15, 255, -1, None]
ENCRYPTIONS = [
    "OPEN",
    "OPEN",
    " open ",
    "WPA2",
    "WPA2",
    "wpa3",
    "WEP",
    "UNKNOWN",
    "",
    " ",
    None,
]
BASE_TIMES = [
    at("23:30", 4),
    at("23:30", 5),
    at("23:30", 8),
    at("01:30", 9),
    at("17:00", 10),
]
OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 1, 2, 10, 30, 40, 60, 100)
    for micros in (0, 0, 0, -1, 1, 120_000)
]
MALFORMED_BODIES = [
    "",
    " ",
    "null",
    "7",
    "sensor rebooted",
    "[1]",
    "[null]",
    "[{}] x",
    "{} {}",
    "{'a':1}",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice

    def random_time(null_rate: float = 0.05) -> datetime | None:
        return None if rng.random() < null_rate else pick(BASE_TIMES) + pick(OFFSETS)

    def random_ids(count: int) -> list[int]:
        """Return distinct IDs in random order, including negative and widely spaced values."""
        return [pick(ID_BASES) + n for n in rng.sample(range(count), count)]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def network_values() -> tuple:
        ssid, bssid = pick(SSIDS), pick(ADDRESSES)
        if rng.random() < 0.15:
            ssid = pick([f"home {rng.randrange(60)}", None])
            bssid = f"0{rng.randrange(90)}"
        return ssid, bssid, pick(RSSI_VALUES), pick(CHANNELS), pick(ENCRYPTIONS)

    def station_values() -> tuple:
        return pick(ADDRESSES), pick(RSSI_VALUES), pick(CHANNELS)

    scans = [(scan_id, pick(SENSORS), random_time()) for scan_id in random_ids(70)]
    parents = [*scans[:60], (None, None, random_time()), (900, None, random_time())]

    def make_readings(make_values, count: int) -> list[tuple]:
        return [
            (
                row_id,
                scan_id,
                *make_values(),
                time if rng.random() < 0.8 else random_time(),
            )
            for row_id, (scan_id, _, time) in zip(
                random_ids(count), rng.choices(parents, k=count)
            )
        ]

    networks, stations = make_readings(network_values, 1200), make_readings(
        station_values, 1200
    )
    for copy_id, (scan_id, sensor, time) in enumerate(
        rng.choices(scans[:5], k=12), start=200
    ):
        delay = timedelta(seconds=pick([0, 60, 120, 120.000001, 200]))
        scans.append((copy_id, sensor, time and time + delay))
        content = [row[2:] for row in networks if row[1] == scan_id]
        networks += [
            (copy_id * 100 + n, copy_id, *row) for n, row in enumerate(content)
        ]

    for flood_id in (300, 301):
        scans.append((flood_id, "lab", random_time(0.5)))
        networks += [
            (
                flood_id * 1000 + n,
                flood_id,
                "cafe",
                f"F{n}",
                -70,
                6,
                pick(ENCRYPTIONS),
                BASE_TIMES[0],
            )
            for n in rng.sample(range(120), 90)
        ]

    def make_payload() -> dict:
        fields = {
            "device_id": pick(SENSORS),
            "networks": [
                dict(
                    zip(
                        ("ssid", "bssid", "rssi", "channel", "encryption"),
                        network_values(),
                    )
                )
                for _ in range(rng.randrange(6))
            ],
            "stations": [
                dict(zip(("mac", "rssi", "channel"), station_values()))
                for _ in range(rng.randrange(3))
            ],
            "firmware": {"build": [1, 2]},
        }
        sampled = {name: value for name, value in fields.items() if rng.random() < 0.9}
        return {
            name: value if rng.random() < 0.9 else None
            for name, value in sampled.items()
        }

    def to_fuzzed_json(value: object) -> str:
        text = json.dumps(
            value, indent=pick([None, 2]), ensure_ascii=pick([True, False])
        )
        return (
            pick([*MALFORMED_BODIES, text[:-1], text[:20]])
            if rng.random() < 0.3
            else text
        )

    def make_archived_scan() -> dict:
        time = pick([random_time(0).isoformat()] * 8 + ["yesterday", None])
        return {
            "scan_id": pick([*map(str, range(25)), "", None]),
            "received_at": time,
            **make_payload(),
        }

    def make_upload() -> dict | list:
        body = make_payload()
        for entry in body.get("networks") or []:
            entry["rssi"] = pick(
                [entry["rssi"]] * 6 + ["n/a", "-50", -50.5, 2**31, True, [1], {}]
            )
        return pick([body] * 9 + [[body]])

    def make_archive_object(index: int) -> tuple:
        bucket = pick(["north", "south"])
        body = pick(
            [[make_archived_scan() for _ in range(rng.randrange(6))]] * 9
            + [make_payload()]
        )
        return f"{bucket}/{index}.json", bucket, random_time(0), to_fuzzed_json(body)

    uploads = [
        (n, random_time(), pick([to_fuzzed_json(make_upload())] * 19 + [None]))
        for n in random_ids(80)
    ]
    return {
        "bronze_scans": with_duplicates(scans),
        "bronze_networks": with_duplicates(networks),
        "bronze_stations": with_duplicates(stations),
        "archive_objects": [make_archive_object(index) for index in range(50)],
        "scan_payloads": with_duplicates(uploads),
        "ap_labels": [
            (n, pick(ADDRESSES), pick([True, True, False, None]), random_time())
            for n in random_ids(60)
        ],
    }
