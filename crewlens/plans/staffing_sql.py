"""Brute-force DuckDB reference queries for the staffing jobs."""

from crewlens.plans.effort_sql import FACTS_CTES
from crewlens.plans.profiles_sql import ACTIVE_AFTER
from crewlens.plans.recommend_sql import skill_check_sql

QUALIFIED_PAIRS = f"""
WITH pairs AS (SELECT task_key, employee_code FROM tasks, employees WHERE is_active)
SELECT task_key, employee_code FROM ({skill_check_sql("pairs")}) WHERE passes
"""

QUALIFIED_STAFF = f"""
SELECT task_key, count(employee_code) AS n_qualified,
       if(n_qualified = 1, min(employee_code), NULL) AS only_employee_code,
       coalesce(bool_or(employee_code = assignee_code), false) AS assignee_qualified
FROM tasks LEFT JOIN ({QUALIFIED_PAIRS}) USING (task_key)
WHERE len(skills) > 0
GROUP BY task_key
"""

STAFFING_GAPS = """
WITH required AS (
    SELECT project_code, generate_subscripts(required_skills, 1)::INT AS position,
           unnest(required_skills).skill AS skill,
           unnest(required_skills).required_level AS required_level
    FROM projects
),
levels AS (
    SELECT employee_code, entry.skill, max(entry.level) AS level
    FROM (SELECT *, unnest(skills) AS entry FROM employees WHERE is_active)
    GROUP BY ALL
),
compared AS (
    SELECT *, level >= coalesce(required_level, level) AS qualifies,
           EXISTS (FROM tasks WHERE project_code = r.project_code AND assignee_code = employee_code)
               AS on_team
    FROM required r LEFT JOIN levels USING (skill)
    WHERE skill IS NOT NULL
)
SELECT project_code, position, skill, required_level,
       count(*) FILTER (qualifies AND on_team) AS n_team_qualified,
       count(*) FILTER (qualifies AND NOT on_team) AS n_other_qualified,
       max(level) FILTER (on_team) AS best_team_level, n_team_qualified = 0 AS is_gap
FROM compared
GROUP BY project_code, position, skill, required_level
"""

MONTHLY_WORKLOAD = f"""
WITH {FACTS_CTES}
SELECT assignee_code, month, count(*) AS n_tasks, count(DISTINCT project_code) AS n_projects,
       coalesce(sum(seconds), 0) / 3600 AS hours, hours / 160 AS utilization,
       coalesce(sum(seconds), 0) > 576000 AS over_limit
FROM facts
WHERE assignee_code IS NOT NULL AND month IS NOT NULL
GROUP BY assignee_code, month
"""

DEMAND_AND_SUPPLY = f"""
WITH {FACTS_CTES},
mentions AS (
    SELECT DISTINCT unnest(skills).skill AS skill, task_key, assignee_code, estimated_hours
    FROM facts WHERE is_open
    UNION ALL BY NAME
    SELECT DISTINCT unnest(skills).skill AS skill, employee_code FROM employees WHERE is_active
)
SELECT skill, count(task_key) AS n_open_tasks,
       count(task_key) - count(assignee_code) AS n_unassigned,
       coalesce(sum(estimated_hours), 0) AS open_hours, count(employee_code) AS n_staff,
       open_hours / nullif(160 * n_staff, 0) AS months_of_work
FROM mentions
WHERE skill IS NOT NULL
GROUP BY skill
"""

TASKS_WITH_INACTIVE_ASSIGNEE = f"""
WITH {FACTS_CTES},
lasts AS (
    SELECT assignee_code, max(dated_at) AS assignee_last_at,
           coalesce(assignee_last_at > {ACTIVE_AFTER}, false) AS is_active
    FROM facts
    GROUP BY assignee_code
),
successors AS (
    SELECT task_key, arg_min(entry, place) AS successor
    FROM (
        SELECT task_key, unnest(candidates) AS entry, generate_subscripts(candidates, 1) AS place
        FROM tasks
    )
    WHERE entry.employee_code IN (SELECT assignee_code FROM lasts WHERE is_active)
    GROUP BY task_key
)
SELECT task_key, assignee_code, assignee_last_at, successor.employee_code AS successor_code,
       successor.score AS successor_score
FROM facts JOIN lasts USING (assignee_code) LEFT JOIN successors USING (task_key)
WHERE is_open AND NOT is_active
"""
