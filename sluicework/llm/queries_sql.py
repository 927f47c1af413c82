"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(rule_host) DESC) = 1
"""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, line_no AS first_no, lead(line_no, 2) OVER in_order AS last_no,
           [bare, lead(bare) OVER in_order, lead(bare, 2) OVER in_order] AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY last_no IS NOT NULL
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_no, last_no)) AS line_no, true AS gone
    FROM (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_no) > 1)
), judged AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY line_no) AS follows_gone
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text,
           count(gone) AS removed_lines, count(*) FILTER (gone AND follows_gone IS NULL) AS passages
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed_lines, 0) AS removed_lines, coalesce(passages, 0)::INT AS passages
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
