import random
from datetime import UTC, datetime, timedelta

import pytest
from sluicework.plans.recommender import Catalogue
from sluicework.streaming import clicks, plays, sensors
from sluicework.streaming.consumers import consume
from sluicework.streaming.runner import read_output
from sluicework.streaming.topics import FolderLog, subscribe
from tests.support import assert_rows_equal


def test_sessionization_prunes_day_partitions_and_merges_across_midnight(
    spark, topic, tmp_path
):
    def send_and_sessionize(*timestamps):
        topic.send(
            *({"user_id": "u", "timestamp": ts.isoformat()} for ts in timestamps)
        )
        clicks.sessionize_clicks(
            topic.subscriber(), tmp_path / "sessions"
        ).awaitTermination()

    before_midnight = datetime(2025, 5, 8, 23, 50)
    after_midnight = datetime(2025, 5, 9, 0, 10)
    send_and_sessionize(before_midnight)
    # Inject a corrupt file so that any batch reading this day's partition fails.
    corrupt_file = (
        next((tmp_path / "sessions/day=2025-05-08").iterdir()) / "damaged.parquet"
    )
    corrupt_file.write_text("not Parquet")
    send_and_sessionize(after_midnight)
    corrupt_file.unlink()
    assert_rows_equal(
        clicks.read_sessions(spark, tmp_path / "sessions"),
        [("u", before_midnight, after_midnight, 2)],
    )


def test_lateness_is_relative_to_each_message_append_time(
    spark, topic, tmp_path, crash_before_commit
):
    window_start = datetime(2025, 3, 9, 2)

    def make_reading(seconds, **measurements):
        return {
            "sensor_id": "s",
            "timestamp": window_start.replace(tzinfo=UTC).timestamp() + seconds,
            **measurements,
        }

    def start_query():
        return sensors.aggregate_hourly_statistics(
            topic.subscriber(), tmp_path / "hours", tmp_path / "late"
        )

    topic.send(
        make_reading(0, temperature=10),
        make_reading(86_400 * 99),
        make_reading(1e10),
        {"sensor_id": "s", "value": 1},
        at=window_start,
    )
    crash_before_commit(start_query)
    on_time = [
        make_reading(1, temperature=30, humidity=50),
        make_reading(3599.999, temperature=50),
        make_reading(3600),
    ]
    topic.send(
        *on_time,
        make_reading(0.999, temperature=-99),
        at=window_start + timedelta(hours=2, seconds=1),
    )
    start_query().awaitTermination()

    assert_rows_equal(
        sensors.read_hourly_statistics(spark, tmp_path / "hours"),
        [
            ("s", window_start, 3, 10.0, 50.0, 30.0, 50.0, None),
            ("s", window_start + timedelta(hours=1), 1, *[None] * 5),
            ("s", window_start + timedelta(days=99), 1, *[None] * 5),
        ],
    )
    assert_rows_equal(
        read_output(spark, tmp_path / "late", "temperature double"), [(-99.0,)]
    )


def test_sessions_do_not_depend_on_arrival_order(
    spark, topic, tmp_path, crash_before_commit
):
    rng = random.Random(10)
    base_time = datetime(2025, 5, 8)
    events = [
        (f"u{rng.randrange(4)}", base_time + timedelta(minutes=15 * rng.randrange(70)))
        for _ in range(120)
    ]
    events += [
        ("edge", base_time),
        ("edge", base_time + timedelta(minutes=30, microseconds=1)),
    ]
    messages = [
        {"user_id": user, "timestamp": ts.isoformat()} for user, ts in events
    ] + [{"user_id": "u0"}, None]

    expected = []
    for user, ts in sorted(events):
        if (
            expected
            and expected[-1][0] == user
            and ts - expected[-1][2] <= timedelta(minutes=30)
        ):
            expected[-1] = (user, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((user, ts, ts, 1))

    def start_query():
        return clicks.sessionize_clicks(topic.subscriber(), tmp_path / "sessions")

    topic.send(*messages[:40])
    start_query().awaitTermination()
    topic.send(*messages[40:80])
    crash_before_commit(start_query)
    topic.send(*messages[80:])
    start_query().awaitTermination()
    assert_rows_equal(clicks.read_sessions(spark, tmp_path / "sessions"), expected)


def test_plays_are_deduplicated_regardless_of_arrival_delay(
    spark, topic, tmp_path, crash_before_commit
):
    play = {"user_id": "7", "track_id": "t", "timestamp": "2025-05-08T17:00:00Z"}

    def start_query():
        return plays.deduplicate_plays(
            topic.subscriber(), tmp_path / "plays", tmp_path / "unusable"
        )

    topic.send(play, play, None, None)
    crash_before_commit(start_query)
    equivalent_play = play | {"user_id": 7, "timestamp": "2025-05-09T00:00:00+07:00"}
    topic.send(equivalent_play, play | {"track_id": "T"}, None, at=datetime(2030, 1, 1))
    start_query().awaitTermination()

    played_at = datetime(2025, 5, 8, 17, tzinfo=UTC)
    assert_rows_equal(
        read_output(spark, tmp_path / "plays", plays.PLAY_SCHEMA),
        [("7", "t", played_at), ("7", "T", played_at)],
    )
    assert read_output(spark, tmp_path / "unusable", "offset_no bigint").count() == 3
