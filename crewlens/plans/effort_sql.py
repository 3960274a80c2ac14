"""DuckDB reference queries for the effort jobs."""

from crewlens.plans.ingest_sql import FEED_CTES, PAGES_CTES, WINNERS_CTES

# Tasks with the derived columns that most queries use.
FACTS_CTES = """
facts AS (
    SELECT *,
           CASE WHEN status = 'To Do' THEN 0 ELSE spent_seconds END AS seconds,
           coalesce(seconds, 0) / 3600 AS actual_hours,
           CASE WHEN year(changed_at) <> 9999 THEN changed_at END AS dated_at,
           strftime(dated_at, '%Y-%m') AS month,
           coalesce(status, '') NOT IN ('Resolved', 'Closed') AS is_open
    FROM tasks
)"""


def estimates_sql(source: str) -> str:
    """Build a query that returns the tasks in ``source`` with recomputed estimates."""
    return f"""
    SELECT * EXCLUDE (estimated_hours),
           coalesce(seconds, 0) / 3600 AS actual_hours,
           if(keeps, coalesce(estimated_hours, 0) * 3600, mean) AS estimate,
           abs(coalesce(seconds, 0) - estimate) <= 0.05::DOUBLE * estimate AS well_estimated,
           if(keeps, coalesce(estimated_hours, 0), mean / 3600) AS estimated_hours
    FROM (
        SELECT *,
               status IS NOT DISTINCT FROM 'To Do' OR project_code IS NULL
                   OR count(assignee_code) OVER (PARTITION BY project_code) = 0 AS keeps,
               coalesce(if(assignee_code IS NULL,
                           avg(seconds) OVER (PARTITION BY project_code),
                           avg(seconds) OVER (PARTITION BY project_code, assignee_code)), 0) AS mean
        FROM (SELECT *, if(status = 'To Do', 0, spent_seconds)::DOUBLE AS seconds FROM {source})
    )"""


TASK_ESTIMATES = f"""
SELECT task_key, actual_hours, estimated_hours, well_estimated FROM ({estimates_sql("tasks")})
"""

REFRESHED_ESTIMATES = f"""
WITH RECURSIVE {FEED_CTES}, {WINNERS_CTES},
carried AS (
    SELECT m.* EXCLUDE (estimated_hours), e.estimated_hours,
           e.estimated_hours AS old_estimated_hours
    FROM merged m LEFT JOIN ({TASK_ESTIMATES}) e USING (task_key)
)
SELECT task_key, old_estimated_hours, actual_hours, estimated_hours, well_estimated
FROM ({estimates_sql("carried")})
"""

ESTIMATES_AFTER_INGEST = f"""
WITH RECURSIVE {PAGES_CTES}, {WINNERS_CTES}
SELECT task_key, changed_at, project_code, assignee_code, status, actual_hours, estimated_hours,
       well_estimated
FROM ({estimates_sql("merged")})
"""

ASSIGNEE_MEAN_EFFORT = f"""
WITH {FACTS_CTES}
SELECT project_code, assignee_code, count(*) AS n_tasks, count(seconds) AS n_timed,
       avg(seconds) / 3600 AS mean_hours,
       avg(seconds) / nullif(any_value(project_mean), 0) AS ratio_to_project
FROM (SELECT *, avg(seconds) OVER (PARTITION BY project_code) AS project_mean FROM facts)
WHERE project_code IS NOT NULL AND assignee_code IS NOT NULL
GROUP BY ALL
"""

PROJECT_MEAN_EFFORT = f"""
WITH {FACTS_CTES}
SELECT project_code, project_name, count(*) AS n_tasks, count(assignee_code) AS n_assigned,
       count(DISTINCT assignee_code) AS n_assignees,
       coalesce(sum(seconds), 0) / 3600 AS total_hours, avg(seconds) / 3600 AS mean_hours
FROM facts LEFT JOIN projects USING (project_code)
WHERE project_code IS NOT NULL
GROUP BY ALL
"""

ESTIMATE_ACCURACY = f"""
SELECT project_code,
       if(year(changed_at) <> 9999, strftime(changed_at, '%Y-%m'), 'undated') AS month,
       count(*) AS n_tasks,
       count(*) FILTER (well_estimated) AS n_well,
       count(*) FILTER (NOT well_estimated AND coalesce(seconds, 0) > estimate) AS n_over,
       n_tasks - n_well - n_over AS n_under,
       sum(actual_hours) AS actual_hours, sum(estimated_hours) AS estimated_hours,
       n_well / n_tasks AS well_share
FROM ({estimates_sql("tasks")})
WHERE project_code IS NOT NULL AND status IS DISTINCT FROM 'To Do'
GROUP BY 1, 2
"""
