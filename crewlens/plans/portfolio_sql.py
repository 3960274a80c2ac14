"""Brute-force DuckDB reference queries for the project portfolio jobs."""

from crewlens.plans.labels_sql import skill_names_sql
from crewlens.plans.recommend_sql import skill_check_sql

COMPLETION_FORECAST = """
WITH work AS (
    SELECT project_code, assignee_code,
           coalesce(status NOT IN ('Resolved', 'Closed'), true) AS is_open,
           if(is_open AND estimated_hours > 0, estimated_hours, 0) AS cost,
           EXISTS (FROM employees WHERE is_active AND employee_code = assignee_code) AS is_owned
    FROM tasks
    WHERE project_code IS NOT NULL
),
team AS (SELECT DISTINCT project_code, assignee_code AS person FROM work WHERE is_owned),
totals AS (
    SELECT project_code, count(*) FILTER (is_open) AS n_open_tasks, sum(cost) AS open_hours,
           sum(if(is_owned, 0, cost)) AS unowned_hours,
           count(DISTINCT assignee_code) FILTER (is_owned) AS n_team
    FROM work
    GROUP BY project_code
),
loads AS (
    SELECT project_code, person,
           sum(CASE WHEN NOT is_owned THEN cost / n_team WHEN assignee_code = person THEN cost END)
               AS hours
    FROM team JOIN work USING (project_code) JOIN totals USING (project_code)
    GROUP BY ALL
),
ends AS (
    SELECT this.project_code, person, sum(least(this.hours, other.hours)) / 160 AS months
    FROM loads this JOIN loads other USING (person)
    GROUP BY ALL
)
SELECT totals.*, max(months) AS months_to_finish
FROM totals LEFT JOIN ends USING (project_code)
WHERE n_open_tasks > 0
GROUP BY ALL
"""

_SKILL_SET = (
    "list_sort(list_distinct([e.skill FOR e IN coalesce(skills, []) IF e.skill <> '']))"
)

PEER_COMPARISON = f"""
WITH finished AS (
    SELECT task_id, project_code, spent_seconds, coalesce(issue_type, '') AS issue_type,
           {_SKILL_SET} AS wanted
    FROM tasks
    WHERE status IN ('Resolved', 'Closed') AND project_code IS NOT NULL AND spent_seconds > 0
),
compared AS (
    SELECT own.task_id, own.project_code, own.spent_seconds, avg(peer.spent_seconds) AS expected
    FROM finished own LEFT JOIN finished peer
      ON own.issue_type = peer.issue_type AND own.wanted = peer.wanted
     AND own.project_code <> peer.project_code
    GROUP BY ALL
)
SELECT project_code, count(*) AS n_finished, count(expected) AS n_compared,
       count(*) FILTER (spent_seconds > expected) AS n_slower,
       coalesce(sum(spent_seconds) FILTER (expected IS NOT NULL), 0) / 3600 AS actual_hours,
       coalesce(sum(expected), 0) / 3600 AS expected_hours,
       actual_hours / nullif(expected_hours, 0) AS effort_ratio
FROM compared
GROUP BY project_code
"""

EXTERNAL_CANDIDATE_SIMILARITIES = f"""
WITH counts AS (
    SELECT project_code, skill, count(*) AS n
    FROM (SELECT project_code, unnest({_SKILL_SET}) AS skill FROM tasks)
    WHERE project_code IS NOT NULL
    GROUP BY ALL
),
profiles AS (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY project_code)) AS weight FROM counts),
cosines AS (
    SELECT own.project_code, other.project_code AS source_project_code,
           sum(own.weight * other.weight) AS similarity
    FROM profiles own JOIN profiles other USING (skill)
    GROUP BY ALL
),
team AS (
    SELECT project_code, employee_code, count(*) AS n_tasks
    FROM tasks JOIN employees ON assignee_code = employee_code AND is_active
    GROUP BY ALL
),
offers AS (
    SELECT cosines.project_code, employee_code, source_project_code,
           n_tasks AS n_source_tasks, similarity
    FROM cosines JOIN team ON team.project_code = source_project_code
)
SELECT * FROM offers ANTI JOIN team USING (project_code, employee_code)
"""

_OPEN_WORK_CTES = """
open_tasks AS (
    SELECT *, greatest(estimated_hours, 0) AS cost FROM tasks
    WHERE project_code IS NOT NULL AND coalesce(status NOT IN ('Resolved', 'Closed'), true)
),
teams AS (
    SELECT DISTINCT project_code, employee_code
    FROM tasks JOIN employees ON employee_code = assignee_code
    WHERE is_active AND project_code IS NOT NULL
)"""

# Hours to allocate and the eligible employees. The allocation itself is left unspecified.
DEMANDS_AND_ELIGIBLE_STAFF = f"""
WITH {_OPEN_WORK_CTES},
parts AS (
    SELECT project_code, cost / greatest(len(wanted), 1) AS part,
           unnest(if(len(wanted) = 0, [''], wanted)) AS skill
    FROM (SELECT *, {skill_names_sql("skills")} AS wanted FROM open_tasks)
),
demands AS (SELECT project_code, skill, sum(part) AS hours FROM parts GROUP BY ALL HAVING hours > 0)
SELECT *, ARRAY(SELECT employee_code FROM teams t JOIN employees e USING (employee_code)
                WHERE t.project_code = d.project_code
                  AND (d.skill = '' OR list_contains({skill_names_sql("e.skills")}, d.skill))
          ) AS servers
FROM demands d
"""

# Open tasks of active employees, with qualified substitutes and their available hours.
TASK_SUBSTITUTES = f"""
WITH {_OPEN_WORK_CTES},
pairs AS (
    SELECT task_key, employee_code FROM open_tasks JOIN teams USING (project_code)
    WHERE employee_code <> assignee_code
),
loads AS (SELECT assignee_code AS employee_code, sum(cost) AS hours FROM open_tasks GROUP BY ALL),
qualified AS (
    SELECT task_key, list(employee_code ORDER BY employee_code) AS stand_ins,
           list(greatest(160 - coalesce(hours, 0), 0) ORDER BY employee_code) AS spare_hours
    FROM ({skill_check_sql("pairs")}) LEFT JOIN loads USING (employee_code)
    WHERE len(unmet) = 0 GROUP BY task_key
)
SELECT assignee_code, task_key, cost, stand_ins, spare_hours
FROM open_tasks LEFT JOIN qualified USING (task_key)
WHERE assignee_code IN (SELECT employee_code FROM teams)
"""

ABSENCE_IMPACT_WITHOUT_COVER = f"""
SELECT assignee_code AS employee_code, count(*) AS n_open_tasks, sum(cost) AS open_hours,
       sum(if(stand_ins IS NULL, cost, 0)) AS sole_hours
FROM ({TASK_SUBSTITUTES}) GROUP BY ALL
"""
