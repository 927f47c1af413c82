import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from sluicework.functions.times import utc_now
from sluicework.operators.frames import create_small_dataframe
from sluicework.schemas import SHOP_ORDERS, to_ddl
from sluicework.sources.tables import stream_parquet
from sluicework.streaming import topics
from sluicework.streaming.consumers import consume
from sluicework.streaming.runner import Stream
from sluicework.streaming.sensors import publish_running_averages
from tests.support import assert_rows_equal, collect_column, collect_rows, table


def test_publishers_assign_unique_offsets_and_record_publish_time(spark, topic):
    topic.send({"sensor_id": "a", "value": 1}, {"sensor_id": "a", "value": 2})
    started_at = utc_now()
    for publisher in ("first", "second"):
        publish_running_averages(
            topic.subscriber(publisher), topic.log, "averages"
        ).awaitTermination()
    published_df = topic.log.read(spark, "averages")
    assert published_df.select("partition_no", "offset_no").distinct().count() == 4
    assert min(collect_column(published_df, "appended_at")) >= started_at


def test_subscribers_track_offsets_independently_and_resolve_latest_on_first_start(
    spark, topic, tmp_path
):
    def consume_from(start):
        topics.record_deliveries(
            topic.subscriber(start, start=start), tmp_path / f"{start}-out"
        ).awaitTermination()
        return topics.read_deliveries(spark, tmp_path / f"{start}-out").drop("topic")

    topic.send(b"abc", None)
    assert_rows_equal(
        consume_from("earliest"), [(0, 1, 0, 0, 0, 3), (1, 1, 0, 0, 1, 0)]
    )
    assert_rows_equal(consume_from("latest"), [])
    topic.send(b"\xff\xfe", at=utc_now())
    assert_rows_equal(
        consume_from("earliest"), [(0, 2, 0, 1, 0, 5), (1, 1, 0, 0, 1, 0)]
    )
    assert_rows_equal(consume_from("latest"), [(0, 1, 1, 1, 0, 2)])
    with pytest.raises(ValueError, match="start position"):
        topic.subscriber(start="middle")


def test_rows_are_published_exactly_once_and_serialized_losslessly(
    spark, topic, tmp_path, crash_before_commit
):
    order = {
        "order_id": 2**62 + 1,
        "amount": Decimal("9999999999999999.99"),
        "status": 'é "x"\n',
    }
    created_at = datetime(2025, 3, 9, 2, 30, 0, 1)

    def start_query():
        orders_stream = Stream(
            stream_parquet(spark, tmp_path / "orders", to_ddl(SHOP_ORDERS)),
            tmp_path / "checkpoint",
        )
        return topics.publish_rows(orders_stream, topic.log, "orders")

    table(spark, SHOP_ORDERS, order | {"created_at": created_at}, {}, {}).write.parquet(
        str(tmp_path / "orders")
    )
    crash_before_commit(start_query)
    table(spark, SHOP_ORDERS, {}).write.parquet(str(tmp_path / "orders"), "append")
    start_query().awaitTermination()

    published_df = topic.log.read(spark, "orders")
    assert published_df.select("partition_no", "offset_no").distinct().count() == 4
    assert set(collect_column(published_df, "key")) == {None}
    payloads = [
        json.loads(value, parse_float=Decimal)
        for value in collect_column(published_df, "value")
    ]
    *all_null_payloads, populated_payload = sorted(
        payloads, key=lambda payload: any(payload.values())
    )
    assert all_null_payloads == [dict.fromkeys(SHOP_ORDERS)] * 3
    assert populated_payload == order | {
        "customer_id": None,
        "created_at": created_at.isoformat(),
    }


def test_kafka_options_and_columns(spark):
    log = topics.KafkaLog("broker:9092", {"maxOffsetsPerTrigger": "10"})
    assert log.source_options(["a", "b"], None) == {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "10",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    for start_time in ("1970-01-01T00:01", "1970-01-01T02:01+02:00"):
        assert (
            log.source_options([], datetime.fromisoformat(start_time))[
                "startingTimestamp"
            ]
            == "60000"
        )

    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = topics.from_kafka(
        create_small_dataframe(
            spark,
            [(None, b"{}", "a", 1, 2, datetime(2025, 5, 8, tzinfo=UTC))],
            kafka_schema,
        )
    )
    assert messages_df.dtypes == list(topics.MESSAGE_SCHEMA.items())
    assert collect_rows(messages_df) == [("a", 1, 2, datetime(2025, 5, 8), b"{}", None)]
