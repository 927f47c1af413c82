"""DuckDB SQL equivalents of the queries in :mod:`sluicework.queries.workforce`."""

_EMPLOYEES_JOIN_DEPARTMENTS = "employees e JOIN departments d ON d.id = e.department_id"
_DEPARTMENTS_LEFT_JOIN_EMPLOYEES = (
    "departments d LEFT JOIN employees e ON d.id = e.department_id"
)
_HIRE_RANGE = "min(hire_date) AS earliest_hire, max(hire_date) AS latest_hire"

EMPLOYEE_REPORT = f"""
SELECT e.id, first_name, last_name, email, d.name AS department_name, hire_date, e.created_at, e.updated_at
FROM {_EMPLOYEES_JOIN_DEPARTMENTS}
"""

FIRST_EMPLOYEE = f"{EMPLOYEE_REPORT} WHERE e.id = 1"

FIRST_DEPARTMENT_STAFF = (
    "SELECT first_name, last_name, email FROM employees WHERE department_id = 1"
)

FOCUS_DEPARTMENT_STAFF = f"""
SELECT first_name, last_name, d.name AS department FROM {_EMPLOYEES_JOIN_DEPARTMENTS} WHERE d.name IN ('Engineering', 'Marketing')
"""

FOCUS_DEPARTMENT_HIRES = f"{FOCUS_DEPARTMENT_STAFF} AND hire_date >= DATE '2024-01-01'"

STAFF_DIRECTORY = f"""
SELECT first_name AS "First Name", last_name AS "Last Name", d.name AS "Department" FROM {_EMPLOYEES_JOIN_DEPARTMENTS}
"""

STAFFING = f"""
SELECT d.id AS department_id, d.name AS department_name, e.id AS employee_id, first_name, last_name FROM {_DEPARTMENTS_LEFT_JOIN_EMPLOYEES}
"""

HIRES_OF_2024 = "SELECT first_name, last_name, hire_date FROM employees WHERE year(hire_date) = 2024"

EXACT_CASE_SEARCH = """
SELECT first_name, last_name, email FROM employees
WHERE contains(concat_ws('|', first_name, last_name, email), 'john')
"""

ANY_CASE_SEARCH = f"""
SELECT e.id, first_name, last_name, email, d.name AS department_name FROM {_EMPLOYEES_JOIN_DEPARTMENTS}
WHERE contains(lower(concat_ws('|', first_name, last_name, email)), 'john')
"""

ROSTER = """
SELECT row_number() OVER (ORDER BY last_name NULLS LAST, first_name NULLS LAST, id) AS position,
       first_name, last_name, email
FROM employees
"""

NEWEST_HIRES = f"""
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY hire_date DESC NULLS FIRST, e.id)::INT AS position,
       e.id, first_name, last_name, email, d.name AS department_name, hire_date
FROM {_EMPLOYEES_JOIN_DEPARTMENTS}
JOIN (VALUES ('all', 10), ('Engineering', 5)) lists(scope, size) ON scope IN ('all', d.name)
QUALIFY position <= size
"""

HIRES_BY_BOUND_VALUES = f"""
SELECT call_no, e.id, first_name, last_name, d.name AS department_name, hire_date
FROM {_EMPLOYEES_JOIN_DEPARTMENTS}
JOIN (VALUES (1, 'Engineering', DATE '2024-01-01'),
             (2, 'Research, Applied', DATE '2005-01-01'),
             (3, 'x'' OR ''1''=''1', DATE '2005-01-01')) calls(call_no, department, hired_from)
  ON d.name = department AND hire_date >= hired_from
"""

HIRE_DATE_RANGE = f"SELECT {_HIRE_RANGE} FROM employees"

DEPARTMENT_NAMES = "SELECT DISTINCT name FROM departments"

DEPARTMENT_REPORT = f"""
SELECT d.id, d.name, count(e.id) AS employee_count, {_HIRE_RANGE}, d.created_at, d.updated_at
FROM {_DEPARTMENTS_LEFT_JOIN_EMPLOYEES} GROUP BY ALL
"""

HEADCOUNTS = f"SELECT name AS department, employee_count FROM ({DEPARTMENT_REPORT})"

HEADCOUNTS_BY_NAME = f"SELECT d.name, count(e.id) AS employee_count FROM {_DEPARTMENTS_LEFT_JOIN_EMPLOYEES} GROUP BY ALL"

LARGEST_DEPARTMENTS = f"""
SELECT name AS department_name, employee_count, earliest_hire, latest_hire FROM ({DEPARTMENT_REPORT})
"""

STAFF_WITH_DEPARTMENT_FIGURES = f"""
SELECT e.id AS employee_id, first_name, last_name, email, hire_date, department_id, d.name AS department_name,
       count(*) OVER colleagues AS dept_employee_count,
       min(hire_date) OVER colleagues AS dept_earliest_hire,
       max(hire_date) OVER colleagues AS dept_latest_hire,
       e.created_at AS employee_created_at, e.updated_at AS employee_updated_at,
       d.created_at AS department_created_at, d.updated_at AS department_updated_at
FROM {_EMPLOYEES_JOIN_DEPARTMENTS}
WINDOW colleagues AS (PARTITION BY department_id)
"""

HIRING_SUMMARY = f"""
SELECT d.id AS department_id, d.name AS department_name, count(e.id) AS total_employees, {_HIRE_RANGE},
       count(*) FILTER (hire_date >= DATE '2024-06-01') AS hired_last_year,
       count(*) FILTER (hire_date >= DATE '2025-05-01') AS hired_last_month,
       d.created_at, d.updated_at
FROM {_DEPARTMENTS_LEFT_JOIN_EMPLOYEES} GROUP BY ALL
"""

CONTACT_LIST = """
SELECT 'employees' AS source, id, email, hire_date FROM employees
UNION ALL
SELECT 'shop_customers', customer_id, email, NULL FROM shop_customers
"""

EXPORTED_EMPLOYEES = """
SELECT row_number() OVER (ORDER BY id) AS position,
       * REPLACE (nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, nullif(email, '') AS email)
FROM employees
"""

EXPORTED_REPORTS = f"""
WITH sizes AS (SELECT (SELECT count(*) FROM {_EMPLOYEES_JOIN_DEPARTMENTS}) AS staff, (SELECT count(*) FROM departments) AS units),
reports AS (
    SELECT unnest(['employees', 'departments', 'employees-departments', 'department-summaries']) AS report,
           unnest([staff, units, staff, units]) AS row_count, unnest([8, 7, 14, 9]) AS width
    FROM sizes
)
SELECT report, row_count > 0 AS success, if(success, report || '_20250531_120000.csv', NULL) AS output_name,
       row_count, if(success, width, 0) AS column_count
FROM reports
"""
