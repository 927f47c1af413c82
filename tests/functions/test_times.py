from datetime import UTC, datetime
from decimal import Decimal

from sluicework.functions import times
from tests.support import evaluate

# This local time falls in the DST gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def test_parse_local_time_ignores_offset_and_preserves_fractional_seconds(spark):
    expected = {
        "2025-05-08T16:20:11": datetime(2025, 5, 8, 16, 20, 11),
        "2025-05-08T16:20:11.000123+07:00": datetime(2025, 5, 8, 16, 20, 11, 123),
        "2025-03-09T02:30Z": DST_GAP_TIMESTAMP,
        "20250508T101500": datetime(2025, 5, 8, 10, 15),
        "20250508T101501,25-0300": datetime(2025, 5, 8, 10, 15, 1, 250000),
        "20250309T0230Z": DST_GAP_TIMESTAMP,
        "2025-05-08T10": datetime(2025, 5, 8, 10),
        **dict.fromkeys(["20250508T10:15", "20251340T101500", "20250508"]),
        **dict.fromkeys(
            [
                "2025-13-40T25:61:00",
                "2025-05-08",
                "08/05/2025 4pm",
                "now",
                " 2025-05-08T16:20",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, times.parse_local_time, expected) == expected


def test_parse_instant_applies_offset_and_defaults_to_utc(spark):
    timestamp_strings = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09T08:00+05:30",
        "2025-03-08T23:30:00,0-0300",
    ]
    expected = dict.fromkeys(timestamp_strings, DST_GAP_TIMESTAMP.replace(tzinfo=UTC))
    expected |= dict.fromkeys(
        ["1741487400", "2025-03-09T02:30:00 EST", "2025-03-09T02:30:00+99:00", "", None]
    )
    assert evaluate(spark, times.parse_instant, expected) == expected
    utc_timestamps = evaluate(
        spark,
        lambda text: times.to_utc_ntz(times.parse_instant(text)),
        timestamp_strings,
    )
    assert set(utc_timestamps.values()) == {DST_GAP_TIMESTAMP}


def test_from_epoch_millis_returns_null_outside_year_range(spark):
    start_ms = -9214560000000.0
    end_ms_exclusive = 9214646400000.0
    expected = {
        0.0: datetime(1970, 1, 1),
        1.5: datetime(1970, 1, 1, microsecond=1500),
        start_ms: datetime(1678, 1, 1),
        end_ms_exclusive - 1: datetime(2261, 12, 31, 23, 59, 59, 999000),
        **dict.fromkeys([start_ms - 1, end_ms_exclusive, 1e300, float("-inf"), None]),
    }
    assert (
        evaluate(
            spark,
            lambda millis: times.from_epoch_millis(millis, 1678, 2261),
            expected,
            "double",
        )
        == expected
    )


def test_epoch_seconds_and_run_stamp_ignore_session_time_zone(spark):
    expected_seconds = {
        DST_GAP_TIMESTAMP: Decimal(1741487400),
        datetime(1969, 12, 31, 23, 59, 59, 999999): Decimal("-0.000001"),
    }
    assert (
        evaluate(spark, times.epoch_seconds, expected_seconds, "timestamp_ntz")
        == expected_seconds
    )
    assert evaluate(spark, times.run_stamp, [DST_GAP_TIMESTAMP], "timestamp_ntz") == {
        DST_GAP_TIMESTAMP: "20250309_023000"
    }
