"""Brute-force DuckDB reference queries for the recommendation jobs."""

from crewlens.plans.labels_sql import skill_names_sql
from crewlens.plans.profiles_sql import EMPLOYEE_TENURE
from crewlens.plans.text_sql import HISTORY_CTES


def _skill_ratings_sql(table: str, key: str, field: str) -> str:
    return f"""
    SELECT {key}, entry.skill, arg_max(entry.{field}, place) AS {field}
    FROM (SELECT *, unnest(skills) AS entry, generate_subscripts(skills, 1) AS place FROM {table})
    WHERE entry.skill <> '' AND entry.{field} IS NOT NULL
    GROUP BY ALL"""


def skill_check_sql(pairs_table: str) -> str:
    """Build SQL that checks each (task, employee) pair against the task's skill requirements."""
    return f"""
    SELECT p.*, coalesce(missed, []) AS unmet,
           coalesce(len(t.skills) > 0 AND len(e.skills) > 0 AND missed IS NULL, false) AS passes
    FROM {pairs_table} p
    JOIN tasks t USING (task_key)
    LEFT JOIN employees e USING (employee_code)
    LEFT JOIN (
        SELECT task_key, employee_code, list(DISTINCT skill ORDER BY skill) AS missed
        FROM {pairs_table}
        JOIN ({_skill_ratings_sql("tasks", "task_key", "hours")}) USING (task_key)
        LEFT JOIN ({_skill_ratings_sql("employees", "employee_code", "level")}) USING (employee_code, skill)
        WHERE level IS NULL OR level < least(hours, 10)
        GROUP BY ALL
    ) m ON m.task_key = p.task_key AND m.employee_code IS NOT DISTINCT FROM p.employee_code"""


_SKILL_MATCH = f"""coalesce(
    len(list_intersect({skill_names_sql("t.skills")}, {skill_names_sql("e.skills")}))
        / nullif(len({skill_names_sql("t.skills")}), 0), 0)"""

STORED_ENTRIES_CTES = """
entries AS (
    SELECT task_key, generate_subscripts(candidates, 1)::INT AS position,
           unnest(candidates).employee_code AS employee_code, unnest(candidates).score AS score
    FROM tasks
)"""


def decisions_ctes(proposals_table: str) -> str:
    """Build the recursive ``decisions`` CTE, admitting proposals in order per employee-month."""
    return f"""
queued AS (
    SELECT task_key, position, employee_code, month, score,
           (SELECT coalesce(max(actual_hours), 0) FROM history) * (1 - score) AS cost,
           row_number() OVER (
               PARTITION BY employee_code, month ORDER BY changed_at, task_key, position) AS turn
    FROM {proposals_table} JOIN facts USING (task_key)
    WHERE employee_code IS NOT NULL AND score IS NOT NULL AND month IS NOT NULL
),
decisions AS (
    SELECT *, cost <= 160 AS admitted, if(cost <= 160, cost, 0) AS used_after
    FROM queued WHERE turn = 1
    UNION ALL
    SELECT q.*, d.used_after + q.cost <= 160,
           d.used_after + if(d.used_after + q.cost <= 160, q.cost, 0)
    FROM decisions d
    JOIN queued q ON q.employee_code = d.employee_code AND q.month = d.month AND q.turn = d.turn + 1
)"""


STORED_DECISIONS_CTES = (
    f"{HISTORY_CTES}, {STORED_ENTRIES_CTES}, {decisions_ctes('entries')}"
)

HISTORY_FEATURES = f"""
WITH {HISTORY_CTES}
SELECT task_key, assignee_code, {_SKILL_MATCH} AS skill_match,
       len(t.skills)::INT AS n_task_skills, len(e.skills)::INT AS n_employee_skills,
       ranking_tenure AS tenure,
       (status IS NOT DISTINCT FROM 'Resolved')::INT AS is_resolved,
       (status IS NOT DISTINCT FROM 'Closed')::INT AS is_closed,
       (issue_type IS NOT DISTINCT FROM 'Sub-task')::INT AS is_subtask,
       coalesce(1 - actual_hours / nullif(max(actual_hours) OVER (), 0), 1) AS target
FROM history t
JOIN ({EMPLOYEE_TENURE}) USING (assignee_code)
JOIN employees e ON employee_code = assignee_code
"""

STANDARDIZED_FEATURES = f"""
SELECT task_key,
       coalesce((COLUMNS(* EXCLUDE (task_key)) - avg(COLUMNS(* EXCLUDE (task_key))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (task_key))) OVER (), 0), 0)
FROM (SELECT * EXCLUDE (assignee_code, target) FROM ({HISTORY_FEATURES}))
"""

TOP_CANDIDATES = f"""
WITH {HISTORY_CTES},
scored AS (
    SELECT task_key, employee_code,
           0.5::DOUBLE * {_SKILL_MATCH} + 0.25::DOUBLE * coalesce(profile_tenure, 0) AS score
    FROM history t,
         employees e LEFT JOIN ({EMPLOYEE_TENURE}) n ON n.assignee_code = e.employee_code
    WHERE is_active
)
SELECT task_key,
       row_number() OVER (PARTITION BY task_key ORDER BY score DESC, employee_code)::INT AS rank,
       employee_code, score
FROM scored
QUALIFY rank <= 3
"""

TOP_PROJECT_LEADS = f"""
WITH backlogs AS (
    SELECT project_code, flatten(list(coalesce(skills, []))) AS skills FROM tasks
    WHERE project_code IS NOT NULL AND coalesce(status NOT IN ('Resolved', 'Closed'), true)
    GROUP BY project_code
),
scored AS (
    SELECT project_code, len({skill_names_sql("t.skills")})::INT AS n_skills, employee_code,
           0.5::DOUBLE * {_SKILL_MATCH} + 0.25::DOUBLE * coalesce(profile_tenure, 0) AS score
    FROM backlogs t,
         employees e LEFT JOIN ({EMPLOYEE_TENURE}) n ON n.assignee_code = e.employee_code
    WHERE is_active
)
SELECT project_code, n_skills,
       row_number() OVER (
           PARTITION BY project_code ORDER BY score DESC, employee_code)::INT AS rank,
       employee_code, score
FROM scored
QUALIFY rank <= 3
"""

FORMULA_RECOMMENDATIONS = f"""
WITH RECURSIVE {HISTORY_CTES},
shortlists AS (SELECT *, rank AS position FROM ({TOP_CANDIDATES})),
passing AS (FROM ({skill_check_sql("shortlists")}) WHERE passes),
{decisions_ctes("passing")}
SELECT task_key,
       count(employee_code) OVER (PARTITION BY task_key ORDER BY d.position)::INT AS position,
       employee_code, score,
       coalesce(bool_or(employee_code = assignee_code) OVER (PARTITION BY task_key), false)
           AS assignee_in_candidates
FROM history LEFT JOIN (FROM decisions WHERE admitted) d USING (task_key)
WHERE dated_at IS NOT NULL
"""

CANDIDATE_SKILL_CHECKS = f"""
WITH {STORED_ENTRIES_CTES}
SELECT task_key, position, employee_code, unmet, passes FROM ({skill_check_sql("entries")})
"""

CANDIDATE_HIT_RATE = """
SELECT project_code, count(*) AS n_tasks, count(*) FILTER (len(candidates) = 0) AS n_empty,
       count(*) FILTER (list_contains([c.employee_code FOR c IN candidates], assignee_code))
           AS n_hits,
       count(*) FILTER (candidates[1].employee_code = assignee_code) AS n_first,
       n_hits / n_tasks AS hit_rate
FROM tasks
WHERE project_code IS NOT NULL AND assignee_code IS NOT NULL AND candidates IS NOT NULL
GROUP BY project_code
"""

CAPACITY_DECISIONS = f"""
WITH RECURSIVE {STORED_DECISIONS_CTES}
SELECT task_key, position, employee_code, month, cost, admitted, used_after FROM decisions
"""

RESERVED_HOURS = f"""
WITH RECURSIVE {STORED_DECISIONS_CTES}
SELECT employee_code, month, employee_name,
       count(*) FILTER (admitted) AS n_admitted, count(*) FILTER (NOT admitted) AS n_refused,
       coalesce(sum(cost ORDER BY turn) FILTER (admitted), 0) AS reserved_hours,
       coalesce(sum(cost ORDER BY turn) FILTER (NOT admitted), 0) AS refused_hours
FROM decisions LEFT JOIN employees USING (employee_code)
GROUP BY ALL
"""
