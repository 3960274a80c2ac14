"""DuckDB reference queries for the profile jobs."""

from crewlens.plans.effort_sql import FACTS_CTES
from crewlens.plans.ingest_sql import CLOCK_TIMESTAMP

ACTIVE_AFTER = "TIMESTAMP '2025-05-01 00:00:00'"

EMPLOYEE_TENURE = f"""
WITH {FACTS_CTES},
firsts AS (
    SELECT assignee_code, min(dated_at) AS first_at,
           floor(epoch(TIMESTAMP '2025-06-30' - first_at) / 86400)::BIGINT AS days
    FROM facts
    GROUP BY assignee_code
)
SELECT *,
       least(coalesce(days / nullif(max(days) OVER (), 0), 0), 1) AS profile_tenure,
       coalesce(days / nullif((SELECT max(days) FROM firsts), 0), 0) AS ranking_tenure
FROM firsts
WHERE assignee_code IS NOT NULL
"""

SKILL_EXPERIENCE = """
SELECT *, coalesce((hours - min(hours) OVER own)
                   / nullif(max(hours) OVER own - min(hours) OVER own, 0), 0.5) AS norm
FROM (
    SELECT assignee_code, entry.skill, count(DISTINCT task_key) AS n_tasks,
           sum(round(coalesce(entry.hours, 0) * 3600)) / 3600 AS hours
    FROM (SELECT *, unnest(skills) AS entry FROM tasks)
    WHERE assignee_code IS NOT NULL AND entry.skill IS NOT NULL
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY assignee_code)
"""

EMPLOYEE_ACTIVITY = f"""
WITH {FACTS_CTES}
SELECT employee_code, max(dated_at) AS last_at,
       coalesce(last_at > {ACTIVE_AFTER}, false) AS is_active,
       count(*) FILTER (dated_at > {ACTIVE_AFTER}) AS n_recent_tasks,
       e.is_active IS DISTINCT FROM (n_recent_tasks > 0) AS flag_outdated
FROM employees e LEFT JOIN facts ON assignee_code = employee_code
GROUP BY employee_code, e.is_active
"""

EMPLOYEE_PROFILES = f"""
WITH levels AS (
    SELECT assignee_code AS employee_code, skill,
           1 + 9 * (0.7::DOUBLE * norm + 0.3::DOUBLE * profile_tenure) AS level
    FROM ({SKILL_EXPERIENCE}) JOIN ({EMPLOYEE_TENURE}) USING (assignee_code)
),
untouched AS (FROM employees ANTI JOIN levels USING (employee_code))
SELECT employee_code,
       row_number() OVER (PARTITION BY employee_code ORDER BY skill)::INT AS position,
       skill, level, is_active, {CLOCK_TIMESTAMP} AS modified_at
FROM levels JOIN ({EMPLOYEE_ACTIVITY}) USING (employee_code)
UNION ALL
SELECT employee_code, generate_subscripts(skills, 1)::INT, unnest(skills).skill,
       unnest(skills).level, is_active, modified_at
FROM untouched
UNION ALL
SELECT employee_code, 0, NULL, NULL, is_active, modified_at
FROM untouched WHERE coalesce(len(skills), 0) = 0
"""

QUARTERLY_SKILL_LEVELS = """
WITH known AS (
    SELECT *
    FROM generate_series(TIMESTAMP '2022-10-01', TIMESTAMP '2025-07-01', INTERVAL 3 MONTH) q(as_of)
    JOIN tasks ON changed_at < as_of AND assignee_code IS NOT NULL
),
tenures AS (
    SELECT as_of, assignee_code, floor(epoch(as_of - min(changed_at)) / 86400) AS days,
           coalesce(days / nullif(max(days) OVER (PARTITION BY as_of), 0), 0) AS tenure
    FROM known
    GROUP BY as_of, assignee_code
),
experience AS (
    SELECT as_of, assignee_code, entry.skill,
           sum(round(coalesce(entry.hours, 0) * 3600)) / 3600 AS hours
    FROM (SELECT *, unnest(skills) AS entry FROM known)
    WHERE entry.skill IS NOT NULL
    GROUP BY ALL
)
SELECT as_of::DATE AS as_of, assignee_code, skill, hours,
       1 + 9 * (0.3::DOUBLE * tenure + 0.7::DOUBLE * coalesce(
           (hours - min(hours) OVER own) / nullif(max(hours) OVER own - min(hours) OVER own, 0), 0.5
       )) AS level
FROM experience JOIN tenures USING (as_of, assignee_code)
WINDOW own AS (PARTITION BY as_of, assignee_code)
"""

EXACT_MONTHLY_HEADCOUNT = f"""
WITH {FACTS_CTES}
SELECT skill, coalesce(month, 'all') AS month, count(DISTINCT task_key) AS n_tasks,
       count(DISTINCT assignee_code) AS n_people, count(DISTINCT project_code) AS n_projects
FROM (SELECT *, unnest(skills).skill AS skill FROM facts WHERE month IS NOT NULL)
WHERE skill IS NOT NULL
GROUP BY GROUPING SETS ((skill, month), (skill))
"""
