"""DuckDB SQL equivalents of the queries in :mod:`sluicework.queries.feeds`."""

from sluicework.plans.tokens import API_FIELDS, TRACKED

_ATTEMPTS = """
SELECT request_id, feed, url, run_at, attempt, answers[attempt].http_status AS status, answers[attempt].body AS body,
       coalesce(status < 400 AND json_valid(body), false) AS ok
FROM api_responses, (VALUES (1), (2), (3)) tries(attempt)
"""

_PAGES = f"""
SELECT *, CASE WHEN ok THEN 'ok' WHEN status < 400 THEN 'invalid_json'
               WHEN status < 500 AND status <> 429 THEN 'client_error' ELSE 'exhausted' END AS outcome
FROM ({_ATTEMPTS}) WHERE attempt = 3 OR (status < 500 AND status <> 429)
QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)
"""

_TOKEN_PAGES = f"""
SELECT request_id, run_at, attempt - ok::INT AS error_count, if(ok, body, NULL)::JSON AS payload,
       CASE WHEN json_type(payload) = 'ARRAY' THEN payload
            WHEN json_type(payload, '$.items') = 'ARRAY' THEN payload -> '$.items' END::JSON[] AS elements
FROM ({_ATTEMPTS}) WHERE feed = 'tokens' AND (ok OR attempt = 3)
QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)
"""

_POST_PAGES = f"""
SELECT request_id, run_at, outcome, status, attempt - ok::INT AS error_count, if(ok, body, NULL)::JSON AS payload,
       CASE WHEN json_type(payload) = 'ARRAY' THEN payload
            WHEN json_type(payload, '$.results') = 'ARRAY' THEN payload -> '$.results'
            WHEN json_type(payload, '$.data') = 'ARRAY' THEN payload -> '$.data'
            WHEN json_type(payload, '$.items') = 'ARRAY' THEN payload -> '$.items'
            WHEN json_type(payload, '$.records') = 'ARRAY' THEN payload -> '$.records'
            WHEN len(json_keys(payload)) > 0 THEN json_array(payload) END::JSON[] AS elements
FROM ({_PAGES}) WHERE feed = 'posts'
"""


def _build_records_sql(pages_sql: str) -> str:
    return f"""
    FROM (SELECT request_id, run_at, generate_subscripts(elements, 1)::INT - 1 AS position, unnest(elements) AS record
          FROM ({pages_sql}))
    WHERE json_type(record) = 'OBJECT'
    """


def _build_runs_sql(feed: str, prefix: str) -> str:
    return f"""
    SELECT run_at, requests, concat_ws('_', '{prefix}', stamp, nullif(run_no, 1)) || '.csv' AS snapshot
    FROM (SELECT run_at, count(*) AS requests, strftime(run_at, '%Y%m%d_%H%M%S') AS stamp,
                 row_number() OVER (PARTITION BY stamp ORDER BY run_at) AS run_no
          FROM api_responses WHERE feed = '{feed}' GROUP BY run_at)
    """


def _json_field_sql(name: str, json_types: str = "'VARCHAR'") -> str:
    return f"if(json_type(record, '$.{name}') IN ({json_types}), record ->> '$.{name}', NULL)"


def _json_number_sql(name: str) -> str:
    return _json_field_sql(name, "'BIGINT', 'UBIGINT', 'DOUBLE'") + "::DOUBLE"


def _json_timestamp_sql(name: str) -> str:
    timestamp_sql = f"try(make_timestamp(({_json_number_sql(name)} * 1000)::BIGINT))"
    return f"if(year({timestamp_sql}) BETWEEN 1678 AND 2261, {timestamp_sql}, NULL)"


FETCHED_PAGES = f"""
SELECT request_id, url, outcome, attempt AS attempts, status AS http_status, attempt - ok::INT AS error_count,
       [0, 5, 15][attempt] AS wait_seconds, if(ok, body, NULL) AS body
FROM ({_PAGES})
"""

POST_RECORDS = f"""
SELECT request_id, position, len(json_keys(record))::INT AS field_count, record ->> '$.userId' AS user_id,
       record ->> '$.id' AS id, record ->> '$.title' AS title, record ->> '$.body' AS body
{_build_records_sql(_POST_PAGES)}
"""

POST_SNAPSHOTS = rf"""
WITH records AS (
    SELECT request_id, run_at, json_keys(record) AS names, nullif(record ->> '$.id', '') AS id,
           nullif(record ->> '$.userId', '') AS user_id,
           list_sort([[name, record ->> name] FOR name IN json_keys(record) IF (record ->> name) <> '']) AS filled
    {_build_records_sql(_POST_PAGES)}
),
snapshots AS (
    SELECT run_at, count(*) AS records,
           list_distinct(flatten(list(names))) AS header, count(DISTINCT id) AS ids, count(DISTINCT filled) AS kinds,
           bool_and(list_has_all([pair[1] FOR pair IN filled], ['id', 'title', 'body'])) AS no_empty_required,
           bool_and(regexp_full_match(coalesce(id, '0'), '[+-]?(\d+\.?\d*|\.\d+)')
                    AND regexp_full_match(coalesce(user_id, '0'), '[+-]?(\d+\.?\d*|\.\d+)')) AS valid_types
    FROM records GROUP BY run_at HAVING len(header) > 0
)
SELECT run_at, requests, requests - coalesce(fruitful, 0) AS failed_requests,
       if(records > 0, snapshot, NULL) AS filename,
       coalesce(records, 0) AS row_count, coalesce(len(header), 0)::INT AS column_count,
       list_has_all(header, ['id', 'title', 'body']) AS has_required_columns, no_empty_required,
       ids = records AS unique_ids, kinds = records AS no_duplicates, valid_types,
       CASE WHEN records ISNULL THEN 'failed' WHEN no_empty_required AND no_duplicates THEN 'valid'
            ELSE 'invalid' END AS status
FROM ({_build_runs_sql("posts", "api_data")})
LEFT JOIN (SELECT run_at, count(DISTINCT request_id) AS fruitful FROM records GROUP BY run_at) USING (run_at)
LEFT JOIN snapshots USING (run_at)
"""

SNAPSHOT_MANIFESTS = f"""
SELECT 'success' AS status, filename, row_count AS "rows", column_count AS "columns", run_at AS timestamp,
       min(split_part(url, '?', 1)) AS source
FROM ({POST_SNAPSHOTS}) JOIN api_responses USING (run_at) WHERE feed = 'posts' AND filename NOTNULL GROUP BY ALL
"""

FAILED_POST_REQUESTS = f"""
SELECT run_at, request_id, 'failed' AS status,
       CASE WHEN outcome = 'exhausted' THEN 'All 3 attempts failed'
            WHEN outcome = 'client_error' THEN 'Client error ' || pages.status || ', not retrying'
            WHEN outcome = 'invalid_json' THEN 'API response not valid JSON'
            WHEN json_type(payload) IN ('ARRAY', 'OBJECT')
                 OR json(payload)::VARCHAR IN ('null', 'false', '0', '0.0', '""')
            THEN 'No data received from API' ELSE 'Invalid data format received from API' END AS message,
       error_count
FROM ({_POST_PAGES}) pages ANTI JOIN ({POST_RECORDS}) USING (request_id)
"""

TOKEN_PAGE_RESULTS = f"""
WITH counted AS (
    SELECT *, coalesce(len([element FOR element IN elements IF json_type(element) = 'OBJECT']), 0) AS record_count,
           json(payload)::VARCHAR IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}') AS blank
    FROM ({_TOKEN_PAGES})
)
SELECT request_id, run_at,
       CASE WHEN record_count > 0 THEN 'success' WHEN len(elements) = 0 AND NOT blank THEN 'warning'
            ELSE 'failed' END AS status,
       CASE WHEN record_count > 0 THEN format('Successfully saved {{}} records to database', record_count)
            WHEN payload ISNULL THEN 'All 3 attempts failed'
            WHEN blank THEN 'No data received from API'
            WHEN len(elements) = 0 THEN 'Empty dataset received from API'
            ELSE 'Invalid data format received from API' END AS message,
       error_count, record_count
FROM counted
"""

# DuckDB reformats JSON numbers, so quote those with a fraction or an exponent to preserve their original text.
_TOKEN_PAGES_WITH_QUOTED_NUMBERS = _TOKEN_PAGES.replace(
    "if(ok, body, NULL)",
    r"""regexp_replace(if(ok, body, NULL), '([^\\]": ?)(-?\d+[.eE][-+\deE]*)', '\1"\2"', 'g')""",
)

BACKED_UP_TOKENS = f"""
SELECT snapshot AS filename, {", ".join(f"nullif(record ->> '{name}', '') AS {name}" for name in API_FIELDS.values())},
       to_json(map_from_entries([
           (field, record ->> field) FOR field IN list_sort(json_keys(record))
           IF field NOT IN {tuple(API_FIELDS.values())} AND (record ->> field) <> ''
       ]))::VARCHAR AS other_fields
FROM ({_build_records_sql(_TOKEN_PAGES_WITH_QUOTED_NUMBERS)}) JOIN ({_build_runs_sql("tokens", "token_data")}) USING (run_at)
"""

TOKEN_RECORDS = f"""
SELECT request_id, position, {_json_field_sql("name")} AS name, {_json_field_sql("ticker")} AS symbol, {_json_field_sql("address")} AS address,
       {_json_field_sql("chain")} AS chain, {_json_field_sql("description")} AS description, {_json_field_sql("imageUrl")} AS image_url,
       {_json_number_sql("initPrice")} AS price, {_json_number_sql("lastMcap")} AS market_cap, {_json_number_sql("totalVolume")} AS volume_24h,
       if({_json_number_sql("totalHolders")} % 1 = 0, try_cast({_json_number_sql("totalHolders")} AS INT), NULL) AS holders_count,
       {_json_number_sql("top10HoldPercent")} AS top10_hold_percent, {_json_timestamp_sql("createdAt")} AS created_at,
       {_json_timestamp_sql("lastBuy")} AS last_buy, run_at AS fetch_time,
       {_json_field_sql("isMigratedToDex", "'BOOLEAN'")}::BOOLEAN AS is_migrated_to_dex
{_build_records_sql(_TOKEN_PAGES)}
"""


def _build_upsert_sql(target_sql: str) -> str:
    return f"""
    WITH stored AS ({target_sql}),
    arrived AS (SELECT row_number() OVER (ORDER BY fetch_time, request_id, position) AS arrival,
                       * EXCLUDE (request_id, position)
                FROM ({TOKEN_RECORDS})),
    latest AS (
        SELECT * REPLACE (first(arrival) OVER history AS arrival, first(chain) OVER history AS chain,
                          first(created_at) OVER history AS created_at)
        FROM arrived
        WINDOW history AS (PARTITION BY address, if(address ISNULL, arrival, 0) ORDER BY arrival)
        QUALIFY lead(true) OVER history ISNULL
    )
    SELECT s.id, s.id AS stored_id, 'updated' AS action,
           l.* EXCLUDE (arrival) REPLACE (s.chain AS chain, s.created_at AS created_at)
    FROM stored s JOIN latest l ON s.address = l.address
    UNION ALL
    SELECT id, id, 'unchanged', * EXCLUDE (id) FROM stored ANTI JOIN latest USING (address)
    UNION ALL
    SELECT (SELECT greatest(max(id), 0) FROM stored) + row_number() OVER (ORDER BY arrival), NULL, 'inserted',
           * EXCLUDE (arrival)
    FROM latest ANTI JOIN stored USING (address)
    """


COLLECTED_TOKENS = _build_upsert_sql("FROM tokens")

SEEDED_TOKENS = f"SELECT * EXCLUDE (stored_id, action) FROM ({_build_upsert_sql('FROM tokens LIMIT 0')})"

TOKEN_LISTINGS = """
SELECT 1 AS call_no, row_number() OVER (ORDER BY fetch_time DESC NULLS FIRST, id) AS position, *
FROM tokens QUALIFY position <= 100
UNION ALL
SELECT 2, row_number() OVER (ORDER BY market_cap NULLS LAST, id) AS position, *
FROM tokens QUALIFY position BETWEEN 21 AND 70
"""

TOKEN_HISTORY = f"""
WITH states AS (
    SELECT address, fetch_time AS valid_from, struct_pack({", ".join(TRACKED)}) AS state
    FROM ({TOKEN_RECORDS}) WHERE address NOTNULL
    QUALIFY row_number() OVER (PARTITION BY address, fetch_time ORDER BY request_id DESC, position DESC) = 1
), changes AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY address ORDER BY valid_from))
SELECT address, (row_number() OVER runs)::INT AS version, valid_from, lead(valid_from) OVER runs AS valid_to, state.*
FROM changes WINDOW runs AS (PARTITION BY address ORDER BY valid_from)
"""

LISTED_TOKENS = f"""
SELECT requested_address, if(id ISNULL, 'not_found', 'found') AS status, tokens.*
FROM (SELECT DISTINCT address AS requested_address FROM ({TOKEN_RECORDS}) WHERE address NOTNULL)
LEFT JOIN tokens ON address = requested_address
"""
