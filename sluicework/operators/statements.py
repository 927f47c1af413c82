"""Parameterized SQL execution over DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluicework.schemas import quote_name
from sluicework.storage import make_unique_name


def run_query(
    spark: SparkSession,
    statement: str,
    params: Mapping[str, object] | Sequence[object] = (),
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a statement with ``:name`` or ``?`` parameter markers. ``params`` are bound, never interpolated as SQL.

    The statement can access the catalog, and a query can also reference ``tables`` by name. Those names are
    scoped to this query and do not replace the session's views.
    """
    sql_args = dict(params) if isinstance(params, Mapping) else list(params)
    if not tables:
        return spark.sql(statement, sql_args)

    temp_views = {name: make_unique_name("bound") for name in tables}
    for name, view in temp_views.items():
        tables[name].createTempView(view)
    ctes = ", ".join(
        f"{quote_name(name)} AS (TABLE {view})" for name, view in temp_views.items()
    )
    try:
        return spark.sql(f"WITH {ctes} ({statement.strip().rstrip(';')}\n)", sql_args)
    finally:
        for view in temp_views.values():
            spark.sql(f"DROP VIEW {view}")
