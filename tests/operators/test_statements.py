from sluicework.operators.frames import create_small_dataframe
from sluicework.operators.statements import run_query
from tests.support import collect_rows

# Test payload that would match every row if interpolated into the SQL statement.
SQL_INJECTION_PAYLOAD = "x' OR '1'='1"


def test_binds_parameters_without_sql_injection(spark):
    tables = {
        "people": create_small_dataframe(
            spark,
            [(1, "x"), (2, SQL_INJECTION_PAYLOAD), (3, "{y}")],
            "id int, name string",
        )
    }
    assert collect_rows(
        run_query(
            spark,
            "SELECT id FROM people WHERE name = :name;",
            {"name": SQL_INJECTION_PAYLOAD},
            tables,
        )
    ) == [(2,)]
    paginated_sql = "WITH kept AS (SELECT * FROM people) SELECT id FROM kept ORDER BY id DESC LIMIT ? OFFSET ? -- newest"
    assert collect_rows(run_query(spark, paginated_sql, [2, 1], tables)) == [(2,), (1,)]


def test_table_names_are_scoped_to_one_query(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    views_before = spark.sql("SHOW VIEWS").collect()
    assert (
        run_query(
            spark, "SELECT * FROM numbers", tables={"numbers": spark.range(4)}
        ).count()
        == 4
    )
    assert run_query(spark, "SELECT * FROM numbers").count() == 1
    assert spark.sql("SHOW VIEWS").collect() == views_before
