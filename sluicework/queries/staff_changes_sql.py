"""DuckDB SQL equivalents of the queries in :mod:`sluicework.queries.staff_changes`."""


def _build_inserted_employees_sql(actions: str) -> str:
    return f"""
    SELECT change_id,
           (SELECT greatest(max(id), 0) FROM employees) + row_number() OVER (ORDER BY change_id, d.id) AS id,
           first_name, last_name, email, coalesce(d.id, department_id) AS department_id,
           changed_at::DATE AS hire_date, changed_at AS created_at, changed_at AS updated_at
    FROM employee_changes LEFT JOIN departments d ON action = 'insert_by_name' AND d.name = department_name
    WHERE action IN ({actions}) AND (action = 'insert' OR d.id IS NOT NULL)
    """


_MOVES = """
SELECT change_id, employee_id, count(d.id) AS namesakes, min(d.id) AS target
FROM employee_changes LEFT JOIN departments d ON d.name = department_name
WHERE action = 'move' GROUP BY ALL
"""

_LATEST_MOVES = f"""
SELECT employee_id AS id, arg_max_null(target, change_id) AS target FROM ({_MOVES}) WHERE namesakes < 2 GROUP BY ALL
"""

_IS_DELETED = "EXISTS (FROM employee_changes c WHERE c.action = 'delete' AND c.employee_id = e.id)"

INSERTED_EMPLOYEES = _build_inserted_employees_sql("'insert'")

INSERTED_BY_DEPARTMENT_NAME = _build_inserted_employees_sql("'insert_by_name'")

UPDATED_EMAILS = """
SELECT e.* REPLACE (c.email AS email, c.changed_at AS updated_at), count(*) OVER (PARTITION BY e.id) AS changes_applied
FROM employees e JOIN employee_changes c ON c.employee_id = e.id AND c.action = 'set_email'
QUALIFY change_id = max(change_id) OVER (PARTITION BY e.id)
"""

DEPARTMENT_MOVES = f"""
SELECT change_id, employee_id,
       CASE WHEN e.id IS NULL THEN 'not_found' WHEN namesakes > 1 THEN 'ambiguous'
            WHEN namesakes = 0 THEN 'cleared' ELSE 'moved' END AS outcome,
       if(latest.id IS NULL, e.department_id, latest.target) AS final_department_id, e.updated_at
FROM ({_MOVES}) m LEFT JOIN employees e ON e.id = m.employee_id LEFT JOIN ({_LATEST_MOVES}) latest ON latest.id = e.id
"""

DELETED_EMPLOYEES = f"""
SELECT id, first_name, last_name, (SELECT count(*) FROM employees) - count(*) OVER () AS remaining_rows
FROM employees e WHERE {_IS_DELETED}
"""

EMPLOYEES_AFTER_CHANGES = f"""
SELECT e.* REPLACE (if(u.id IS NULL, e.email, u.email) AS email,
                    if(m.id IS NULL, e.department_id, m.target) AS department_id,
                    if(u.id IS NULL, e.updated_at, u.updated_at) AS updated_at),
       e.id AS stored_id, NULL::BIGINT AS inserted_by
FROM employees e LEFT JOIN ({UPDATED_EMAILS}) u ON u.id = e.id LEFT JOIN ({_LATEST_MOVES}) m ON m.id = e.id
WHERE NOT {_IS_DELETED}
UNION ALL
SELECT * EXCLUDE (change_id), NULL, change_id FROM ({_build_inserted_employees_sql("'insert', 'insert_by_name'")})
"""

REJECTED_CHANGES = """
SELECT change_id, action, employee_id, department_name,
       CASE WHEN action = 'insert' THEN NULL
            WHEN action = 'insert_by_name' THEN if(namesakes = 0, 'unknown_department', NULL)
            WHEN action NOT IN ('set_email', 'move', 'delete') THEN 'ignored'
            WHEN NOT is_stored THEN 'not_found'
            WHEN change_id > first_deletion THEN 'already_deleted'
            WHEN action = 'move' AND namesakes > 1 THEN 'ambiguous' END AS outcome
FROM (SELECT *, (SELECT count(*) FROM departments WHERE name = department_name) AS namesakes,
             EXISTS (FROM employees WHERE id = employee_id) AS is_stored,
             min(change_id) FILTER (action = 'delete') OVER (PARTITION BY employee_id) AS first_deletion
      FROM employee_changes)
WHERE outcome NOTNULL
"""
