"""Run a job from the command line or a scheduler. The exit status is 0 on success and 1 on failure."""

import inspect
import json
import logging
import signal
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluicework.errors import (
    IO_ERRORS,
    DataQualityError,
    UnknownTrackError,
    format_error,
)
from sluicework.functions.times import utc_now
from sluicework.operators.frames import create_small_dataframe
from sluicework.operators.statements import run_query
from sluicework.plans import (
    landing,
    music_tables,
    posts,
    recommender,
    rejections,
    sales_files,
    shop,
    staff_changes,
    tokens,
    validation,
    workforce_exports,
)
from sluicework.plans.workforce import Workforce
from sluicework.queries import available_queries
from sluicework.schemas import API_RESPONSES, to_ddl
from sluicework.session import get_spark
from sluicework.sources import messages
from sluicework.sources.catalog import Dataset
from sluicework.sources.jdbc import Database
from sluicework.sources.rest import Client, HttpClient, RetryPolicy, recorded_answers
from sluicework.sources.stores import Stores
from sluicework.sources.tables import stream_parquet
from sluicework.streaming import clicks, consumers, plays, sensors, topics
from sluicework.streaming.runner import Stream, stop_gracefully
from sluicework.streaming.tokens import COLLECTOR_INTERVAL, start_token_upserts

log = logging.getLogger(__name__)

Option = Callable[[ArgumentParser], object]
Job = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]

_COMMANDS: dict[str, tuple[Job, Sequence[Option]]] = {}
_DECODERS = {
    "clicks": messages.decode_clicks,
    "plays": messages.decode_plays,
    "sensors": messages.decode_sensor_messages,
    "averages": messages.decode_averages,
}


class JobFailedError(Exception):
    """A job ran to completion, but part of its work failed."""


def _make_option(*names: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def _register_command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options)
        return job

    return register


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name.strip(), value


_STORE_OPTION = _make_option(
    "--store",
    type=_parse_key_value,
    action="append",
    required=True,
    metavar="NAME=ROOT",
    help="best first",
)
_DATASET_OPTION = _make_option(
    "--dataset", required=True, help="a catalog database, created if missing"
)
_TABLE_OPTION = _make_option("--table", required=True)
_OUTPUT_OPTION = _make_option("--output", required=True, metavar="FOLDER")
_CHECKPOINT_OPTION = _make_option(
    "--checkpoint",
    required=True,
    metavar="FOLDER",
    help="keeps the position between runs",
)
_TRIGGER_INTERVAL_OPTION = _make_option(
    "--every", help="an interval such as '1 minute'; by default, catch up and stop"
)
_MESSAGE_LOG_OPTIONS = (
    _make_option("--log", required=True, help="kafka://HOST:PORT, or a folder"),
    _make_option(
        "--batch-bytes",
        type=int,
        default=topics.BYTES_PER_BATCH,
        help="bounds a batch from a folder",
    ),
    _make_option(
        "--batch-messages",
        type=int,
        default=topics.MESSAGES_PER_BATCH,
        help="one from Kafka, or of averages",
    ),
)
_FETCH_OPTIONS = (
    _make_option(
        "--replay",
        action="store_true",
        help="use the requests' recorded answers, not the network",
    ),
    _make_option("--tries", type=int, default=RetryPolicy.tries),
    _make_option(
        "--delay",
        type=float,
        default=RetryPolicy.delay_seconds,
        help="seconds before the second try",
    ),
    _make_option(
        "--timeout",
        type=float,
        default=RetryPolicy.timeout_seconds,
        help="seconds per try",
    ),
    _make_option(
        "--headers",
        type=Path,
        metavar="FILE",
        help="NAME=VALUE lines to send with every request",
    ),
)
_JDBC_OPTIONS = (
    _make_option("--jdbc-url", required=True),
    _make_option(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="NAME=VALUE lines, such as user and password",
    ),
)
_TOP_K_OPTION = _make_option("--top-k", type=int, default=recommender.DEFAULT_TOP_K)
_INDEX_OPTION = _make_option(
    "--index",
    metavar="FOLDER",
    help="keeps the index of an unchanged catalogue for later runs",
)
_CHANGES_OPTION = _make_option("changes", help="a Parquet table of requested changes")
_REQUESTS_OPTION = _make_option(
    "requests",
    nargs="+",
    help="page URLs, or a Parquet table of request_id, url, run_at",
)


def _build_subscription_options(topic: str | None = None) -> tuple[Option, ...]:
    return (
        *_MESSAGE_LOG_OPTIONS,
        _make_option("--topic", default=topic, required=topic is None),
        _make_option("--start", choices=topics.START_POSITIONS, default="earliest"),
        _CHECKPOINT_OPTION,
        _TRIGGER_INTERVAL_OPTION,
    )


def _build_stores(spark: SparkSession, args: Namespace) -> Stores:
    return Stores(spark, dict(args.store))


def _read_properties(path: Path | None) -> dict[str, str]:
    return dict(
        _parse_key_value(line)
        for line in (path.read_text().splitlines() if path else [])
        if "=" in line
    )


def _build_database(args: Namespace) -> Database:
    return Database(args.jdbc_url, _read_properties(args.jdbc_properties))


def _read_tracks(spark: SparkSession, args: Namespace) -> DataFrame:
    return recommender.add_row_numbers(spark.table(args.table))


def _require_loaded(load: landing.Load, dataset: str) -> None:
    if rejected_count := load.files.filter("status = 'failed'").count():
        raise JobFailedError(
            f"{rejected_count} files were refused; see table {dataset}.{landing.LOAD_LOG}"
        )


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.requests[0].startswith(("http://", "https://")):
        return spark.read.parquet(*args.requests)
    now = utc_now().replace(microsecond=0)
    request_rows = [
        (request_id, url, now) for request_id, url in enumerate(args.requests, 1)
    ]
    return create_small_dataframe(
        spark, request_rows, "request_id bigint, url string, run_at timestamp_ntz"
    )


def _build_client(args: Namespace) -> Client:
    return (
        recorded_answers if args.replay else HttpClient(_read_properties(args.headers))
    )


def _build_retry_policy(
    args: Namespace, retry_all_failures: bool = False
) -> RetryPolicy:
    return RetryPolicy(args.tries, args.delay, args.timeout, retry_all_failures)


def _run_token_ingestion(
    spark: SparkSession, args: Namespace, store: Dataset | Database, table: str
) -> DataFrame:
    policy = _build_retry_policy(args, retry_all_failures=True)
    results = tokens.collect(
        _read_requests(spark, args),
        _build_client(args),
        store,
        args.output,
        policy,
        table,
    ).results
    if results.filter("status != 'failed'").isEmpty():
        raise JobFailedError(
            f"No page could be collected; see {tokens.RESULTS} in {args.output}"
        )
    return results


def _build_message_log(args: Namespace) -> topics.MessageLog:
    servers = args.log.removeprefix("kafka://")
    if servers == args.log:
        return topics.FolderLog(args.log, bytes_per_batch=args.batch_bytes)
    return topics.KafkaLog(
        servers, {topics.KAFKA_BATCH_LIMIT_OPTION: str(args.batch_messages)}
    )


def _subscribe(spark: SparkSession, args: Namespace) -> Stream:
    return topics.subscribe(
        spark,
        _build_message_log(args),
        [args.topic],
        args.checkpoint,
        args.start,
        args.every,
    )


@_register_command(
    "query",
    _make_option(
        "query",
        choices=available_queries(),
        metavar="QUERY",
        help="one of those that list-queries shows",
    ),
    _make_option("data_dir", help="the folder of Parquet tables"),
    _make_option(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing it",
    ),
)
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a standard report on a folder of tables."""
    result = available_queries()[args.query](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


@_register_command("list-queries")
def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """Show what each standard report returns."""
    for name, query in available_queries().items():
        print(f"{name}\n    {inspect.getdoc(query)}")


@_register_command(
    "sql",
    _make_option("statement"),
    _make_option(
        "--bind",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    ),
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the catalog, with values bound to its :name parameters."""
    return run_query(spark, args.statement, dict(args.bind))


@_register_command(
    "inventory",
    _STORE_OPTION,
    _make_option("patterns", nargs="*", default=landing.EXPECTED_FILES),
)
def _list_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files in the landing zone."""
    return landing.inventory(_build_stores(spark, args), args.patterns)


@_register_command(
    "discover",
    _STORE_OPTION,
    _make_option("patterns", nargs="*", default=landing.ALL_CSV_FILES),
)
def _infer_schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the column types of CSV files."""
    return landing.discover(_build_stores(spark, args), args.patterns).profile.orderBy(
        "header", "position"
    )


@_register_command(
    "load-csv",
    _STORE_OPTION,
    _DATASET_OPTION,
    _TABLE_OPTION,
    _make_option("objects", nargs="+", help="paths or patterns"),
)
def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append CSV objects to a table. If any is rejected, fails after loading the others."""
    load = landing.load_objects(
        _build_stores(spark, args),
        args.objects,
        Dataset(spark, args.dataset),
        args.table,
    )
    _require_loaded(load, args.dataset)
    return load.files


@_register_command("load-sales", _STORE_OPTION, _DATASET_OPTION)
def _load_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the sales exports to the sales table and report revenue. Fails if any export is rejected."""
    refresh = sales_files.load_and_report(
        _build_stores(spark, args), Dataset(spark, args.dataset)
    )
    _require_loaded(refresh.load, args.dataset)
    return refresh.revenue


@_register_command(
    "load-music",
    _STORE_OPTION,
    _DATASET_OPTION,
    _make_option("--folder", default=music_tables.MUSIC_FOLDER),
)
def _load_music(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the five music tables from the source files."""
    return music_tables.load_music_tables(
        _build_stores(spark, args), Dataset(spark, args.dataset), args.folder
    ).tables


@_register_command("vet-files", _STORE_OPTION)
def _validate_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files that the sales and music loads would reject, and why, without loading any."""
    stores = _build_stores(spark, args)
    return rejections.rejected_files(stores, stores)


@_register_command(
    "load-jdbc",
    _make_option("source", help="the table in the database"),
    *_JDBC_OPTIONS,
    _make_option("--split-by", help="a numeric column by which to read in parallel"),
    _DATASET_OPTION,
    _TABLE_OPTION,
)
def _load_jdbc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a catalog table with a copy of a JDBC source table."""
    dataset = Dataset(spark, args.dataset)
    dataset.replace(
        args.table, _build_database(args).read_table(spark, args.source, args.split_by)
    )
    return dataset.table_status([args.table])


@_register_command(
    "export-leads",
    _STORE_OPTION,
    _OUTPUT_OPTION,
    *_JDBC_OPTIONS,
    _make_option("--table", default=sales_files.LEADS_TABLE),
    _make_option("--single-file", action="store_true"),
)
def _export_leads(spark: SparkSession, args: Namespace) -> None:
    """Write the leads in the sales exports to a CSV folder and a database table."""
    stores = _build_stores(spark, args)
    database = _build_database(args)
    if errors := sales_files.export_leads(
        stores, args.output, database, args.table, single_file=args.single_file
    ):
        raise JobFailedError(f"Failed outputs: {', '.join(errors)}")


@_register_command(
    "validate-snapshots",
    _STORE_OPTION,
    _OUTPUT_OPTION,
    _make_option("patterns", nargs="*", default=validation.SNAPSHOT_PATTERNS),
)
def _validate_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate saved snapshots. If any is invalid, fails after saving the results."""
    return validation.validate_snapshots(
        _build_stores(spark, args), args.output, args.patterns
    )


@_register_command(
    "export-table",
    _TABLE_OPTION,
    _OUTPUT_OPTION,
    _make_option("--name", required=True),
    _make_option("--key", default="id"),
)
def _export_table(spark: SparkSession, args: Namespace) -> None:
    """Export a table as CSV in key order. Fails if it is empty."""
    if not workforce_exports.export_table(
        spark.table(args.table), args.output, args.name, args.key
    ):
        raise JobFailedError(f"Nothing was exported from {args.table}")


@_register_command(
    "publish-table",
    _TABLE_OPTION,
    _OUTPUT_OPTION,
    _make_option("--name", required=True),
    _make_option("--key", default="id"),
    _STORE_OPTION,
)
def _publish_table(spark: SparkSession, args: Namespace) -> None:
    """Export a table and upload it to the first available store, overwriting any object with the same name."""
    table = spark.table(args.table)
    stores = _build_stores(spark, args)
    published = workforce_exports.publish_table(
        table, args.output, args.name, [stores], args.key
    )
    if not any(upload.store for upload in published.uploads):
        raise JobFailedError(f"{args.table} was not published")


@_register_command(
    "export-reports",
    _DATASET_OPTION,
    _OUTPUT_OPTION,
    _make_option("--run-time", type=datetime.fromisoformat, help="default: now"),
)
def _export_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the four workforce reports. Attempts all of them, then fails if any was not written."""
    dataset = Dataset(spark, args.dataset)
    workforce = Workforce(
        dataset.read(staff_changes.EMPLOYEES), dataset.read(staff_changes.DEPARTMENTS)
    )
    outcomes = workforce_exports.export_workforce_reports(
        workforce, args.output, args.run_time or utc_now()
    )
    if failed_reports := [row.report for row in outcomes.collect() if not row.success]:
        raise JobFailedError(f"Not exported: {', '.join(failed_reports)}")
    return outcomes


@_register_command("apply-changes", _DATASET_OPTION, _CHANGES_OPTION)
def _apply_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a change log to the employees table."""
    applied = staff_changes.apply_changes(
        Dataset(spark, args.dataset), spark.read.parquet(args.changes)
    )
    return applied.outcomes.groupBy("outcome").count()


@_register_command(
    "apply-changes-jdbc",
    *_JDBC_OPTIONS,
    _CHANGES_OPTION,
    _make_option("--employees", default=staff_changes.EMPLOYEES),
    _make_option("--departments", default=staff_changes.DEPARTMENTS),
)
def _apply_changes_jdbc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a change log to the employees table of a relational database."""
    changes = spark.read.parquet(args.changes)
    applied, _ = staff_changes.apply_changes_in_database(
        _build_database(args), changes, args.employees, args.departments
    )
    return applied.outcomes.groupBy("outcome").count()


@_register_command("build-orders", _DATASET_OPTION)
def _build_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and test the customer order model. Runs all tests, then fails if any failed."""
    return shop.build_and_test_order_model(Dataset(spark, args.dataset))


@_register_command(
    "test-data",
    _DATASET_OPTION,
    _make_option(
        "declaration", type=Path, help="a JSON file: table, column, list of tests"
    ),
)
def _run_data_tests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run declared data tests on any tables of a dataset. Runs all tests, then fails if any failed."""
    return shop.run_data_tests(
        Dataset(spark, args.dataset), json.loads(args.declaration.read_text())
    )


@_register_command("snapshot-posts", _REQUESTS_OPTION, _OUTPUT_OPTION, *_FETCH_OPTIONS)
def _snapshot_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch pages into one CSV snapshot per run. If any snapshot is invalid, fails after saving them all."""
    return posts.ingest_snapshots(
        _read_requests(spark, args),
        _build_client(args),
        args.output,
        _build_retry_policy(args),
    )


@_register_command("init-tokens", _REQUESTS_OPTION, _DATASET_OPTION, *_FETCH_OPTIONS)
def _init_tokens(spark: SparkSession, args: Namespace) -> None:
    """Create the token table and seed it."""
    policy = _build_retry_policy(args, retry_all_failures=True)
    seed_result = tokens.initialize(
        _read_requests(spark, args),
        _build_client(args),
        Dataset(spark, args.dataset),
        policy,
    )
    if not seed_result.success:
        raise JobFailedError(seed_result.error)
    log.info("Loaded %d token records", seed_result.records_loaded)


@_register_command(
    "collect-tokens", _REQUESTS_OPTION, _DATASET_OPTION, _OUTPUT_OPTION, *_FETCH_OPTIONS
)
def _collect_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch token pages, back them up and upsert them. Fails if all pages fail."""
    return _run_token_ingestion(spark, args, Dataset(spark, args.dataset), tokens.TABLE)


@_register_command(
    "collect-tokens-jdbc",
    _REQUESTS_OPTION,
    *_JDBC_OPTIONS,
    _make_option("--table", default=tokens.TABLE),
    _OUTPUT_OPTION,
    *_FETCH_OPTIONS,
)
def _collect_tokens_jdbc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch token pages, back them up and upsert them into a relational database. Fails if all pages fail."""
    return _run_token_ingestion(spark, args, _build_database(args), args.table)


@_register_command("find-token", _DATASET_OPTION, _make_option("address"))
def _find_token(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up a stored token by address, or report that it was not found."""
    return tokens.look_up(Dataset(spark, args.dataset).read(tokens.TABLE), args.address)


@_register_command(
    "stream-tokens",
    _make_option("inbox", help="a folder in which Parquet files of requests arrive"),
    _DATASET_OPTION,
    _CHECKPOINT_OPTION,
    _make_option("--every", default=COLLECTOR_INTERVAL),
    _make_option(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="catch up and stop",
    ),
    *_FETCH_OPTIONS,
)
def _stream_tokens(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Fetch and upsert token pages from a stream of requests."""
    requests = Stream(
        stream_parquet(spark, args.inbox, to_ddl(API_RESPONSES)),
        args.checkpoint,
        args.every,
    )
    policy = _build_retry_policy(args, retry_all_failures=True)
    return start_token_upserts(
        requests, _build_client(args), Dataset(spark, args.dataset), policy
    )


@_register_command("recommend", _TABLE_OPTION, _make_option("track_id"), _TOP_K_OPTION)
def _recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the tracks most similar to a given track."""
    return recommender.find_similar_tracks(
        _read_tracks(spark, args), args.track_id, args.top_k
    )


@_register_command(
    "answer-requests",
    _TABLE_OPTION,
    _make_option("requests", help="Parquet with request_id, track_id, top_k"),
    _OUTPUT_OPTION,
    _INDEX_OPTION,
)
def _answer_requests(spark: SparkSession, args: Namespace) -> None:
    """Write the most similar tracks for a table of requests."""
    requests = spark.read.parquet(args.requests)
    recommender.answer_requests(
        _read_tracks(spark, args), requests, args.index
    ).write.parquet(args.output)


@_register_command(
    "build-neighbours", _TABLE_OPTION, _DATASET_OPTION, _TOP_K_OPTION, _INDEX_OPTION
)
def _build_neighbours(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store recommendations for every track in a catalogue table."""
    catalogue = recommender.Catalogue(_read_tracks(spark, args), args.index)
    return catalogue.store_neighbours(Dataset(spark, args.dataset), args.top_k)


@_register_command(
    "publish",
    _make_option("rows", help="a folder of Parquet files"),
    *_MESSAGE_LOG_OPTIONS,
    _make_option("--topic", required=True),
    _CHECKPOINT_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def _publish(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish rows to a topic as JSON."""
    schema = spark.read.parquet(args.rows).schema.toDDL()
    stream_df = stream_parquet(
        spark, args.rows, schema, bytes_per_batch=args.batch_bytes
    )
    return topics.publish_rows(
        Stream(stream_df, args.checkpoint, args.every),
        _build_message_log(args),
        args.topic,
    )


@_register_command(
    "consume",
    _make_option("kind", choices=_DECODERS),
    *_build_subscription_options(),
    _make_option("--output", help="default: console"),
)
def _consume(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Decode a topic and append a row per message."""
    return consumers.consume(_subscribe(spark, args), _DECODERS[args.kind], args.output)


@_register_command(
    "average-sensors",
    *_build_subscription_options(messages.SENSOR_TOPIC),
    _make_option("--to-topic", default=messages.AVERAGE_TOPIC),
    _make_option(
        "--allow-late",
        action="store_true",
        help="count a reading that shows up out of order, rather than stop",
    ),
)
def _average_sensors(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish each sensor's running average for every reading."""
    readings = _subscribe(spark, args)
    output_log = _build_message_log(args)
    return sensors.publish_running_averages(
        readings, output_log, args.to_topic, args.batch_messages, args.allow_late
    )


@_register_command(
    "sensor-hours",
    *_build_subscription_options(messages.SENSOR_TOPIC),
    _OUTPUT_OPTION,
    _make_option("--late-output", required=True),
)
def _aggregate_sensors_hourly(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain hourly climate statistics per sensor."""
    return sensors.aggregate_hourly_statistics(
        _subscribe(spark, args), args.output, args.late_output
    )


@_register_command(
    "click-sessions", *_build_subscription_options(messages.CLICK_TOPIC), _OUTPUT_OPTION
)
def _sessionize_clicks(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally sessionize clicks by user."""
    return clicks.sessionize_clicks(_subscribe(spark, args), args.output)


@_register_command(
    "dedupe-plays",
    *_build_subscription_options(messages.PLAY_TOPIC),
    _OUTPUT_OPTION,
    _make_option("--unusable-output", required=True),
)
def _dedupe_plays(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate play events and append them to the output."""
    return plays.deduplicate_plays(
        _subscribe(spark, args), args.output, args.unusable_output
    )


@_register_command(
    "suggest-tracks",
    *_build_subscription_options(messages.PLAY_TOPIC),
    _DATASET_OPTION,
    _OUTPUT_OPTION,
)
def _suggest_tracks(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Suggest a next track for every play, using the table written by build-neighbours."""
    neighbours = Dataset(spark, args.dataset).read(recommender.NEIGHBOURS_TABLE)
    return plays.suggest_next_tracks(_subscribe(spark, args), neighbours, args.output)


def _run_until_stopped(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate. Ctrl-C or SIGTERM stops it after the current micro-batch."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_event.is_set():
                stop_gracefully(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified by the arguments and return the exit status."""
    parser = ArgumentParser(prog="sluicework", description=__doc__)
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        dest="rows_shown",
        help="how many result rows to show",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        for add_option in options:
            add_option(subparser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sluicework").setLevel(logging.INFO)
    try:
        result = _COMMANDS[args.command][0](
            get_spark(f"sluicework {args.command}"), args
        )
        if isinstance(result, StreamingQuery):
            _run_until_stopped(result)
        elif result is not None:
            result.show(args.rows_shown, truncate=80)
    except (DataQualityError, JobFailedError, UnknownTrackError, *IO_ERRORS) as error:
        log.error("%s", format_error(error), exc_info=isinstance(error, IO_ERRORS))
        return 1
    return 0
