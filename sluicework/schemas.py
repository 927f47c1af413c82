"""Column names and Spark SQL types of the business tables. Every ``timestamp_ntz`` is in UTC."""

from collections.abc import Mapping

Schema = Mapping[str, str]

DEPARTMENTS: Schema = {
    "id": "bigint",
    "name": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

EMPLOYEES: Schema = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "department_id": "bigint",
    "hire_date": "date",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

EMPLOYEE_CHANGES: Schema = {
    "change_id": "bigint",
    "action": "string",
    "employee_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "department_id": "bigint",
    "department_name": "string",
    "changed_at": "timestamp_ntz",
}

SHOP_CUSTOMERS: Schema = {"customer_id": "bigint", "name": "string", "email": "string"}

SHOP_ORDERS: Schema = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "amount": "decimal(18,2)",
    "status": "string",
    "created_at": "timestamp_ntz",
}

OPPORTUNITIES: Schema = {
    "entry_date": "date",
    "salesperson": "string",
    "lead_name": "string",
    "segment": "string",
    "region": "string",
    "target_close": "date",
    "forecasted_monthly_revenue": "decimal(18,2)",
    "opportunity_stage": "string",
    "weighted_revenue": "decimal(18,2)",
    "closed_opportunity": "boolean",
    "active_opportunity": "boolean",
    "latest_status_entry": "boolean",
}

TOKENS: Schema = {
    "id": "bigint",
    "name": "string",
    "symbol": "string",
    "address": "string",
    "chain": "string",
    "description": "string",
    "image_url": "string",
    "price": "double",
    "market_cap": "double",
    "volume_24h": "double",
    "holders_count": "int",
    "top10_hold_percent": "double",
    "created_at": "timestamp_ntz",
    "last_buy": "timestamp_ntz",
    "fetch_time": "timestamp_ntz",
    "is_migrated_to_dex": "boolean",
}

API_RESPONSES: Schema = {
    "request_id": "bigint",
    "feed": "string",
    "url": "string",
    "run_at": "timestamp_ntz",
    "answers": "array<struct<http_status:int,error:string,body:string>>",
}

TRACKS: Schema = {
    "row_no": "bigint",
    "valence": "double",
    "year": "bigint",
    "acousticness": "double",
    "artists": "string",
    "danceability": "double",
    "duration_ms": "bigint",
    "energy": "double",
    "explicit": "bigint",
    "id": "string",
    "instrumentalness": "double",
    "key": "bigint",
    "liveness": "double",
    "loudness": "double",
    "mode": "bigint",
    "name": "string",
    "popularity": "bigint",
    "release_date": "string",
    "speechiness": "double",
    "tempo": "double",
}

RECOMMEND_REQUESTS: Schema = {
    "request_id": "bigint",
    "track_id": "string",
    "top_k": "int",
    "requested_at": "timestamp_ntz",
}

LANDING_FILES: Schema = {
    "path": "string",
    "store": "string",
    "modified_at": "timestamp_ntz",
    "content": "string",
}

TOPIC_MESSAGES: Schema = {
    "topic": "string",
    "partition_no": "bigint",
    "offset_no": "bigint",
    "appended_at": "timestamp_ntz",
    "value": "binary",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "employee_changes": EMPLOYEE_CHANGES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "opportunities": OPPORTUNITIES,
    "tokens": TOKENS,
    "api_responses": API_RESPONSES,
    "tracks": TRACKS,
    "recommend_requests": RECOMMEND_REQUESTS,
    "landing_files": LANDING_FILES,
    "topic_messages": TOPIC_MESSAGES,
}


def quote_name(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quote_name(name)} {sql_type}" for name, sql_type in schema.items()
    )
