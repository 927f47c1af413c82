"""Streaming job for the token collector."""

from pyspark.sql.streaming import StreamingQuery

from sluicework.plans.tokens import COLLECTOR_POLICY, TABLE, merge_records, normalize
from sluicework.schemas import TOKENS
from sluicework.sources.catalog import Dataset
from sluicework.sources.rest import Client, RetryPolicy, fetch_pages
from sluicework.storage import VersionRetention, join_path, make_unique_name
from sluicework.streaming.runner import MicroBatch, Stream

COLLECTOR_INTERVAL = "30 minutes"


def start_token_upserts(
    requests: Stream,
    client: Client,
    dataset: Dataset,
    retry_policy: RetryPolicy = COLLECTOR_POLICY,
) -> StreamingQuery:
    """Start fetching each batch of page requests and upserting its records into the token table.

    A table property records the last committed batch, and each table version is named after the batch that wrote it.
    A replayed batch that matches either is skipped, which makes retries idempotent.
    """
    dataset.ensure(TABLE, TOKENS)
    retention = VersionRetention(dataset.spark)

    def upsert_batch(batch: MicroBatch) -> None:
        last_batch_key = f"last_batch.{batch.stream_id}"
        expected_batch_id = int(dataset.properties(TABLE).get(last_batch_key, -1)) + 1
        if batch.number > expected_batch_id:
            raise RuntimeError(
                f"Table {TABLE} lacks this stream's earlier batches; was its catalog not kept?"
            )
        if (
            batch.number == expected_batch_id
            and not dataset.version(TABLE).startswith(batch.name)
            and not batch.rows.isEmpty()
        ):
            version = make_unique_name(batch.name)
            with retention.adding(join_path(dataset.versions_folder(TABLE), version)):
                merge_records(
                    dataset,
                    normalize(fetch_pages(batch.rows, client, retry_policy)),
                    version=version,
                )
        dataset.set_property(TABLE, last_batch_key, str(batch.number))

    return requests.for_each_batch(upsert_batch)
