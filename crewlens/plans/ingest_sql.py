"""DuckDB reference queries for the ingestion jobs.

Generated IDs are omitted because their values are unspecified. Constants ending in ``_CTES`` are
common table expressions shared by other queries.
"""

CLOCK_TIMESTAMP = "TIMESTAMP '2025-06-30 12:00:00'"


def trim_sql(text_expr: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\s\v\x{85}\p{Z}]+"
    return f"regexp_replace({text_expr}, '^{whitespace}|{whitespace}$', '', 'g')"


PAGES_CTES = """
pages AS (
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.issues') = 'ARRAY' THEN json_extract(body, '$.issues[*]') END
    END AS issues
    FROM issue_pages
),
page_issues AS (
    SELECT page_id, project_name, unnest(issues) AS issue,
           generate_subscripts(issues, 1) AS position
    FROM pages
    WHERE project_name IN (SELECT project_name FROM tracked_projects)
),
sent AS (
    SELECT [page_id, position] AS revision,
           issue ->> '$.key' AS issue_key,
           issue ->> '$.fields.statuscategorychangedate' AS raw_date,
           CAST(issue ->> '$.fields.timespent' AS BIGINT) AS timespent,
           issue ->> '$.fields.project.key' AS project_key,
           issue ->> '$.fields.assignee.displayName' AS assignee_name,
           issue ->> '$.fields.status.name' AS status,
           issue ->> '$.fields.issuetype.name' AS issue_type,
           issue ->> '$.fields.summary' AS summary,
           CAST(issue -> '$.fields.description' AS VARCHAR) AS description
    FROM page_issues
)"""

FEED_CTES = """
sent AS (
    SELECT DISTINCT [delivery_id] AS revision, delivery_id, fetched_at, issue_key,
           issue_fields.statuscategorychangedate AS raw_date,
           issue_fields.timespent AS timespent,
           issue_fields.project.key AS project_key,
           issue_fields.assignee.displayname AS assignee_name,
           issue_fields.status.name AS status,
           issue_fields.issuetype.name AS issue_type,
           issue_fields.summary AS summary,
           issue_fields.description AS description
    FROM issue_feed
)"""

# Expand each JSON tree top-down, then concatenate its text nodes bottom-up, one level at a time.
FLAT_CTES = rf"""
nodes AS (
    SELECT revision, []::BIGINT[] AS path, NULL::VARCHAR AS name,
           CASE WHEN json_valid(description) THEN description::JSON END AS node
    FROM sent
    UNION ALL
    SELECT revision, list_append(path, generate_subscripts(children, 1)), unnest(names),
           unnest(children)
    FROM (
        SELECT revision, path, json_keys(node) AS names,
               CASE json_type(node) WHEN 'OBJECT' THEN json_extract(node, '$.*')
                                    WHEN 'ARRAY' THEN json_extract(node, '$[*]') END AS children
        FROM nodes
        WHERE name IS DISTINCT FROM 'text'
    )
),
parts AS (
    SELECT revision, path, CASE WHEN name = 'text' THEN node ->> '$' ELSE '' END AS part
    FROM nodes
    WHERE name IS DISTINCT FROM 'text' OR json_type(node) = 'VARCHAR'
),
joined AS (
    (SELECT * FROM parts QUALIFY len(path) = max(len(path)) OVER (PARTITION BY revision))
    UNION ALL
    SELECT p.revision, p.path, coalesce(below.part, p.part)
    FROM (SELECT DISTINCT revision, len(path) - 1 AS depth FROM joined) AS step
    JOIN parts p ON p.revision = step.revision AND len(p.path) = step.depth
    LEFT JOIN (
        SELECT j.revision, j.path[:-2] AS path, {trim_sql(
            "string_agg(j.part, ' ' ORDER BY n.name IS DISTINCT FROM 'text', j.path[-1])")} AS part
        FROM joined j JOIN nodes n USING (revision, path)
        GROUP BY ALL
    ) AS below ON below.revision = p.revision AND below.path = p.path
),
descriptions AS (SELECT revision, part AS description_text FROM joined WHERE len(path) = 0),
flat AS (
    SELECT revision, coalesce(issue_key, '') AS issue_key,
           CASE WHEN coalesce(raw_date, '') = '' THEN TIMESTAMP '9999-12-31 00:00:00'
                ELSE coalesce(try_strptime(left(raw_date, 19), '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(raw_date, '%Y-%m-%d'),
                              TIMESTAMP '9999-12-31 23:59:59') END AS changed_at,
           coalesce(timespent, 0) AS spent_seconds,
           coalesce(project_key, '') AS project_name,
           coalesce(assignee_name, '') AS assignee_name,
           coalesce(status, '') AS status,
           coalesce(issue_type, '') AS issue_type,
           coalesce(summary, '') || chr(10) || description_text AS text
    FROM sent JOIN descriptions USING (revision)
)"""

NAMED_CTES = f"""
named AS (
    SELECT revision, issue_key, assignee_name, nullif(project_key, '') AS project_name,
           CASE WHEN contains(assignee_name, ',')
                THEN {trim_sql("split_part(assignee_name, ',', 2)")} || ' '
                     || {trim_sql("split_part(assignee_name, ',', 1)")}
                ELSE nullif(assignee_name, '') END AS employee_name,
           sha256(project_name) AS project_code,
           sha256(employee_name) AS assignee_code,
           coalesce(replace(issue_key, project_name, project_code), issue_key) AS task_key
    FROM sent
    WHERE issue_key <> ''
)"""

WINNERS_CTES = f"""{FLAT_CTES}, {NAMED_CTES},
winners AS (
    SELECT task_key, revision, changed_at, spent_seconds, project_code, assignee_code, status,
           issue_type, text
    FROM named JOIN flat USING (revision)
    QUALIFY row_number() OVER (PARTITION BY task_key ORDER BY revision DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS action FROM tasks WHERE task_key NOT IN (SELECT task_key FROM winners)
    UNION ALL BY NAME
    SELECT w.*, t.task_id, t.candidates, t.skills, {CLOCK_TIMESTAMP} AS modified_at,
           CASE WHEN t.task_id IS NULL THEN 0 ELSE t.estimated_hours END AS estimated_hours,
           CASE WHEN t.task_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM winners w LEFT JOIN tasks t USING (task_key)
)"""

PAGE_ISSUES_WITHOUT_DESCRIPTION = f"""
WITH {PAGES_CTES}
SELECT revision[1] AS page_id, revision[2]::INT AS position, * EXCLUDE (revision, description)
FROM sent
"""

FETCH_ERROR_AUDIT = f"""
WITH {PAGES_CTES},
lost AS (SELECT project_name, start_at FROM pages GROUP BY ALL HAVING count(issues) = 0)
SELECT project_name,
       (SELECT count(*) FROM pages WHERE project_name = t.project_name) AS n_pages,
       (SELECT count(*) - count(issues) FROM pages WHERE project_name = t.project_name) AS n_failed,
       (SELECT count(*) FROM page_issues WHERE project_name = t.project_name) AS n_issues,
       (SELECT count(DISTINCT nullif(issue ->> '$.key', '')) FROM page_issues
        WHERE project_name = t.project_name) AS n_keys,
       (SELECT count(*) FROM lost WHERE project_name = t.project_name) AS n_lost_offsets,
       (SELECT min(start_at) FROM lost WHERE project_name = t.project_name) AS resume_at,
       CASE WHEN project_name NOT IN (SELECT project_name FROM pages) THEN 'not_fetched'
            WHEN project_name NOT IN (SELECT project_name FROM pages WHERE issues IS NOT NULL)
                THEN 'failed'
            WHEN project_name IN (SELECT project_name FROM lost) THEN 'partial'
            ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT project_name FROM tracked_projects) t
"""

DESCRIPTION_TEXTS = f"""
WITH RECURSIVE {FEED_CTES}, {FLAT_CTES}
SELECT revision[1] AS delivery_id, description_text FROM descriptions
"""

FLAT_ISSUES = f"""
WITH RECURSIVE {FEED_CTES}, {FLAT_CTES}
SELECT revision[1] AS delivery_id, * EXCLUDE (revision) FROM flat
"""

PSEUDONYMIZED_ISSUES = f"""
WITH {FEED_CTES}, {NAMED_CTES}
SELECT revision[1] AS delivery_id, task_key, project_code, assignee_code FROM named
"""

EMPLOYEE_DIRECTORY = f"""
WITH {FEED_CTES}, {NAMED_CTES}
SELECT assignee_code AS employee_code, employee_name,
       count(DISTINCT assignee_name) AS n_spellings, count(DISTINCT issue_key) AS n_issues,
       employee_name NOT IN (SELECT employee_name FROM employees) AS is_new
FROM named
WHERE employee_name IS NOT NULL
GROUP BY assignee_code, employee_name
"""

PROJECT_DIRECTORY = f"""
WITH {FEED_CTES}, {NAMED_CTES}
SELECT DISTINCT project_code, project_name,
       project_name NOT IN (SELECT project_name FROM projects) AS is_new
FROM named
WHERE project_name IS NOT NULL
"""

STALE_OVERWRITES = f"""
WITH {FEED_CTES},
applied AS (
    FROM sent QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY delivery_id DESC) = 1
),
freshest AS (
    FROM sent
    QUALIFY row_number() OVER (
        PARTITION BY issue_key ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT issue_key, a.delivery_id AS applied_id, f.delivery_id AS freshest_id,
       (epoch_us(f.fetched_at) - epoch_us(a.fetched_at)) / 1e6 AS lag_seconds,
       a.status AS applied_status, f.status AS freshest_status,
       coalesce(f.timespent, 0) - coalesce(a.timespent, 0) AS lost_seconds
FROM applied a JOIN freshest f USING (issue_key)
WHERE issue_key <> '' AND a.delivery_id <> f.delivery_id
"""

MERGE_CHANGE_PREVIEW = f"""
WITH RECURSIVE {FEED_CTES}, {WINNERS_CTES},
compared AS (
    SELECT task_key, revision[1] AS delivery_id, t.task_id IS NULL AS is_new,
           list_filter([
               if(w.changed_at IS DISTINCT FROM t.changed_at, 'changed_at', NULL),
               if(w.spent_seconds IS DISTINCT FROM t.spent_seconds, 'spent_seconds', NULL),
               if(w.project_code IS DISTINCT FROM t.project_code, 'project_code', NULL),
               if(w.assignee_code IS DISTINCT FROM t.assignee_code, 'assignee_code', NULL),
               if(w.status IS DISTINCT FROM t.status, 'status', NULL),
               if(w.issue_type IS DISTINCT FROM t.issue_type, 'issue_type', NULL),
               if(w.text IS DISTINCT FROM t.text, 'text', NULL)
           ], lambda name: name IS NOT NULL AND t.task_id IS NOT NULL) AS changed_columns,
           w.spent_seconds - coalesce(t.spent_seconds, 0) AS added_seconds
    FROM winners w LEFT JOIN tasks t USING (task_key)
)
SELECT task_key, delivery_id,
       CASE WHEN is_new THEN 'new' WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'same' END
           AS change,
       changed_columns, added_seconds
FROM compared
"""

UPSERTED_TASKS_WITHOUT_IDS = f"""
WITH RECURSIVE {FEED_CTES}, {WINNERS_CTES}
SELECT * EXCLUDE (task_id, revision) FROM merged
"""

UPSERTED_EMPLOYEES_WITHOUT_IDS = f"""
WITH seen AS ({EMPLOYEE_DIRECTORY})
SELECT * EXCLUDE (employee_id), 'kept' AS action FROM employees ANTI JOIN seen USING (employee_name)
UNION ALL
SELECT employee_code, employee_name, NULL, true, {CLOCK_TIMESTAMP}, if(is_new, 'inserted', 'updated')
FROM seen
"""

UPSERTED_PROJECTS_WITHOUT_IDS = f"""
WITH seen AS ({PROJECT_DIRECTORY})
SELECT * EXCLUDE (project_id), 'kept' AS action FROM projects ANTI JOIN seen USING (project_name)
UNION ALL
SELECT project_code, project_name, NULL, {CLOCK_TIMESTAMP}, if(is_new, 'inserted', 'updated') FROM seen
"""

INGESTED_TASKS_WITHOUT_IDS = f"""
WITH RECURSIVE {PAGES_CTES}, {WINNERS_CTES}
SELECT task_key, changed_at, spent_seconds, project_code, assignee_code, status, issue_type, text,
       estimated_hours, len(skills)::INT AS n_skills, len(candidates)::INT AS n_candidates,
       employee_name AS assignee_name, project_name, modified_at
FROM merged
LEFT JOIN (
    SELECT assignee_code, employee_name FROM named
    UNION SELECT employee_code, employee_name FROM employees
) USING (assignee_code)
LEFT JOIN (
    SELECT project_code, project_name FROM named
    UNION SELECT project_code, project_name FROM projects
) USING (project_code)
"""

FIRST_LOAD_WITHOUT_IDS = f"""
WITH RECURSIVE {PAGES_CTES}, {WINNERS_CTES}
SELECT 'tasks' AS table_name, task_key AS record_key, NULL AS clear_name, NULL AS n_tasks
FROM winners
UNION
SELECT 'employees', assignee_code, employee_name,
       (SELECT count(*) FROM winners WHERE assignee_code = n.assignee_code)
FROM named n WHERE assignee_code IS NOT NULL
UNION
SELECT 'projects', project_code, project_name,
       (SELECT count(*) FROM winners WHERE project_code = n.project_code)
FROM named n WHERE project_code IS NOT NULL
"""

COLUMN_COUNTS = """
WITH records AS (
    SELECT 'tasks' AS table_name, to_json(tasks) AS record FROM tasks
    UNION ALL SELECT 'employees', to_json(employees) FROM employees
    UNION ALL SELECT 'projects', to_json(projects) FROM projects
),
cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name,
           unnest(json_extract(record, '$.*')) AS cell
    FROM records
)
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (coalesce(json_type(cell), 'NULL') = 'NULL') AS n_null,
       count(*) FILTER (cell::VARCHAR IN ('""', '[]')) AS n_empty,
       coalesce(sum(json_array_length(cell)), 0)::BIGINT AS n_entries
FROM cells
GROUP BY ALL
"""

INTEGRITY_VIOLATIONS = """
WITH identifiers AS (
    SELECT 'tasks' AS table_name, 'id' AS word, task_id::VARCHAR AS value FROM tasks
    UNION ALL SELECT 'tasks', 'key', task_key FROM tasks
    UNION ALL SELECT 'employees', 'id', employee_id::VARCHAR FROM employees
    UNION ALL SELECT 'employees', 'key', employee_code FROM employees
    UNION ALL SELECT 'employees', 'name', employee_name FROM employees
    UNION ALL SELECT 'projects', 'id', project_id::VARCHAR FROM projects
    UNION ALL SELECT 'projects', 'key', project_code FROM projects
    UNION ALL SELECT 'projects', 'name', project_name FROM projects
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, word, value) AS n FROM identifiers
),
numbered AS (SELECT *, row_number() OVER () AS row_id FROM tasks),
pointers AS (
    SELECT 'project_unknown' AS rule, row_id, project_code AS code,
           project_code IN (SELECT project_code FROM projects) AS is_known
    FROM numbered
    UNION ALL
    SELECT rule, row_id, code, code IN (SELECT employee_code FROM employees)
    FROM (
        SELECT 'assignee_unknown' AS rule, row_id, assignee_code AS code FROM numbered
        UNION ALL SELECT 'candidate_unknown', row_id, unnest(candidates).employee_code FROM numbered
        UNION ALL SELECT 'candidate_unknown', NULL, NULL
    )
)
SELECT table_name, word || '_null' AS rule, count(*) - count(value) AS n_rows, 0::BIGINT AS n_values
FROM counted GROUP BY ALL
UNION ALL
SELECT table_name, word || '_repeated', count(*) FILTER (n > 1),
       count(DISTINCT value) FILTER (n > 1)
FROM counted GROUP BY ALL
UNION ALL
SELECT 'tasks', rule, count(DISTINCT row_id) FILTER (code IS NOT NULL AND is_known IS NOT TRUE),
       count(DISTINCT code) FILTER (is_known IS NOT TRUE)
FROM pointers GROUP BY ALL
"""
