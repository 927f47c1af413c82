"""API feed queries. All except :func:`live_pages` replay the responses recorded in ``api_responses``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_filter, map_from_arrays, size, to_json

from sluicework.operators.frames import prepend_literal_columns, union_by_name
from sluicework.operators.skew import join_lookup
from sluicework.plans import posts, tokens
from sluicework.plans.validation import read_snapshots
from sluicework.sources.catalog import Dataset
from sluicework.sources.csv_files import named_field
from sluicework.sources.payloads import parse_pages, with_record_counts
from sluicework.sources.rest import HttpClient, fetch_pages, recorded_answers
from sluicework.sources.stores import Stores
from sluicework.sources.tables import read_table
from sluicework.storage import make_scratch_path


def _read_requests(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses").filter(col("feed") == feed)


def _fetch_token_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_pages(
        _read_requests(spark, data_dir, "tokens"),
        recorded_answers,
        tokens.COLLECTOR_POLICY,
    )


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome under the default retry policy, with the response body if it is valid JSON."""
    pages = fetch_pages(read_table(spark, data_dir, "api_responses"), recorded_answers)
    return pages.select(
        "request_id",
        "url",
        "outcome",
        "attempts",
        "http_status",
        size("errors").alias("error_count"),
        col("wait_seconds").cast("int"),
        "body",
    )


def live_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each URL over HTTP once per run and return every request joined to its saved page."""
    requests = read_table(spark, data_dir, "api_responses").drop("answers")
    pages = fetch_pages(requests.select("url", "run_at").distinct(), HttpClient())
    # Force a sort-merge join: saved pages compress so well that Spark would broadcast more than fits in driver memory.
    return join_lookup(requests, pages.hint("merge"), ["url", "run_at"]).select(
        "request_id", "feed", *pages.columns
    )


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post, regardless of payload structure. Write requests with no posts to an error log."""
    parsed_pages = parse_pages(
        fetch_pages(_read_requests(spark, data_dir, "posts"), recorded_answers)
    )
    posts.failed_requests(parsed_pages).write.json(
        make_scratch_path(spark, posts.ERROR_LOG_FOLDER)
    )
    return posts.extract_post_records(parsed_pages)


def post_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run of the posts feed as a CSV snapshot and return the validation results."""
    requests = _read_requests(spark, data_dir, "posts")
    return posts.ingest_snapshots(
        requests,
        recorded_answers,
        make_scratch_path(spark, "output"),
        raise_on_failure=False,
    )


def snapshot_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run of the posts feed as a CSV snapshot and read back the manifests."""
    output_dir = make_scratch_path(spark, "output")
    posts.ingest_snapshots(
        _read_requests(spark, data_dir, "posts"),
        recorded_answers,
        output_dir,
        raise_on_failure=False,
    )
    return posts.read_manifests(spark, output_dir)


def token_page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's status, message, failed attempt count and record count for each token page."""
    results = tokens.page_results(
        with_record_counts(_fetch_token_pages(spark, data_dir), tokens.ENVELOPE)
    )
    return results.select(
        "request_id", "run_at", "status", "message", "error_count", "record_count"
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched token records, normalized to the token table's column names and types."""
    return tokens.normalize(_fetch_token_pages(spark, data_dir))


def backed_up_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up each run's raw token records and read them back, with unknown fields packed into a JSON object."""
    backup_dir = make_scratch_path(spark, "backups")
    tokens.fetch_and_back_up(
        _read_requests(spark, data_dir, "tokens"), recorded_answers, backup_dir
    )
    stores = Stores(spark, {"backups": backup_dir})
    known_fields = list(tokens.API_FIELDS.values())
    records = read_snapshots(stores, stores.list_files(tokens.BACKUP_FILES)).records
    field_map = map_from_arrays("header", "fields")
    unknown_fields = map_filter(
        field_map, lambda name, value: ~name.isin(known_fields) & value.isNotNull()
    )
    known_columns = (named_field(name).alias(name) for name in known_fields)
    return records.select(
        col("path").alias("filename"),
        *known_columns,
        to_json(unknown_fields).alias("other_fields"),
    )


def collected_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched tokens into a scratch copy of the token table and return it with each row's merge action."""
    dataset = Dataset.scratch(spark, data_dir, [tokens.TABLE])
    requests = _read_requests(spark, data_dir, "tokens")
    table = tokens.collect(
        requests, recorded_answers, dataset, make_scratch_path(spark, "backups")
    ).table
    if table is None:
        raise OSError(f"Could not store the token table in {dataset.location}")
    return tokens.with_stored_ids(table)


def seeded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new token table from the fetched pages and return it."""
    dataset = Dataset.scratch(spark)
    seed_result = tokens.initialize(
        _read_requests(spark, data_dir, "tokens"), recorded_answers, dataset
    )
    if not seed_result.success:
        raise OSError(seed_result.error)
    return dataset.read(tokens.TABLE)


def token_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two pages of the token table: the latest 100 rows, and rows 21 to 70 by ascending market cap."""
    table = read_table(spark, data_dir, tokens.TABLE)
    market_cap_page = tokens.token_page(
        table, limit=50, offset=20, sort_by="market_cap", direction="asc"
    )
    return union_by_name(
        [
            prepend_literal_columns(tokens.token_page(table), call_no=1),
            prepend_literal_columns(market_cap_page, call_no=2),
        ]
    )


def token_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history (SCD Type 2) of each token across runs."""
    return Dataset.scratch(spark).replace(
        tokens.HISTORY_TABLE, tokens.history(token_records(spark, data_dir))
    )


def listed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each address from the feed in the stored token table."""
    return tokens.look_up(
        read_table(spark, data_dir, tokens.TABLE), token_records(spark, data_dir)
    )
