"""DuckDB reference queries for the reports."""

from crewlens.plans.effort_sql import FACTS_CTES

_LIST_SIZES_CTES = f"""{FACTS_CTES},
sized AS (
    SELECT *, coalesce(len(candidates), 0) AS n_candidates, coalesce(len(skills), 0) AS n_skills,
           least(n_candidates, n_skills) AS shorter, greatest(n_candidates, n_skills) AS longer
    FROM facts
)"""

TASK_HISTORY = f"""
WITH {_LIST_SIZES_CTES}
SELECT task_id, position::INT AS position,
       project_name || '-' || split_part(task_key, '-', 2) AS display_key,
       changed_at, actual_hours, estimated_hours,
       abs(coalesce(seconds, 0) - coalesce(estimated_hours, 0) * 3600)
           <= 0.05::DOUBLE * (coalesce(estimated_hours, 0) * 3600) AS well_estimated,
       project_name,
       coalesce(list_contains([x.employee_code FOR x IN candidates], assignee_code), false)
           AS assignee_in_candidates,
       a.employee_name AS assignee_name, status, issue_type, text,
       c.employee_name AS candidate_name,
       [x.level FOR x IN c.skills IF x.skill = t.skills[position].skill][1] AS candidate_level,
       t.skills[position].skill AS skill,
       least(t.skills[position].hours, 10) AS experience,
       t.modified_at
FROM (SELECT *, unnest(if(longer = 0, [0], range(1, shorter + 1))) AS position FROM sized) t
LEFT JOIN projects USING (project_code)
LEFT JOIN employees a ON a.employee_code = assignee_code
LEFT JOIN employees c ON c.employee_code = candidates[position].employee_code
"""

CURRENT_TASKS = f"""
SELECT *, CASE status WHEN 'Resolved' THEN 'FFC6EFCE' WHEN 'In Progress' THEN 'FFFFEB9C'
                      WHEN 'To Do' THEN 'FFFFC7CE' WHEN 'Open' THEN 'FFCCE5FF'
                      WHEN 'Waiting' THEN 'FFB2B2B2' WHEN 'Closed' THEN 'abdbe3'
                      WHEN 'Reopen' THEN 'FFCCE5FF' ELSE 'FFFFFFFF' END AS status_color
FROM ({TASK_HISTORY})
WHERE changed_at >= '2025-06-01' OR (status = 'In Progress' AND changed_at >= '2025-03-01')
"""

EMPLOYEE_SKILLS = """
SELECT employee_id, generate_subscripts(skills, 1)::INT AS position, employee_name, is_active,
       unnest(skills).skill AS skill, unnest(skills).level AS level, modified_at
FROM employees
"""

PROJECT_SKILLS = """
SELECT project_id, generate_subscripts(required_skills, 1)::INT AS position, project_name,
       unnest(required_skills).skill AS skill,
       unnest(required_skills).required_level AS required_level, modified_at
FROM projects
UNION ALL
SELECT project_id, 0, project_name, NULL, NULL, modified_at
FROM projects WHERE coalesce(len(required_skills), 0) = 0
"""

UNPAIRED_ENTRIES = f"""
WITH {_LIST_SIZES_CTES}
SELECT task_key, position::INT AS position,
       if(n_candidates > n_skills, 'candidate', 'skill') AS kind,
       employee_name AS candidate_name, candidates[position].score AS score,
       t.skills[position].skill AS skill, t.skills[position].hours AS hours,
       shorter = 0 AS task_hidden
FROM (SELECT *, unnest(range(shorter + 1, longer + 1)) AS position FROM sized) t
LEFT JOIN employees e ON e.employee_code = candidates[position].employee_code
"""

EXPORT_MANIFEST = f"""
SELECT *
FROM (VALUES ('management_20250630'), ('management_20250630_v1')) exports(export_name), (
    SELECT 'current_tasks_report' AS report, count(*) AS n_rows, count(DISTINCT task_id) AS n_ids,
           coalesce(sum(length(text)), 0)::BIGINT AS text_chars
    FROM ({CURRENT_TASKS})
    UNION ALL
    SELECT 'task_history_report', count(*), count(DISTINCT task_id),
           coalesce(sum(length(text)), 0)::BIGINT
    FROM ({TASK_HISTORY})
    UNION ALL
    SELECT 'employee_skills_report', count(*), count(DISTINCT employee_id), 0
    FROM ({EMPLOYEE_SKILLS})
    UNION ALL
    SELECT 'project_skills_report', count(*), count(DISTINCT project_id), 0 FROM ({PROJECT_SKILLS})
)
"""
