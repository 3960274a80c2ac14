"""DuckDB batch queries that define the expected final output of each streaming job."""

from crewlens.plans.ingest_sql import FEED_CTES, FLAT_CTES, PAGES_CTES, WINNERS_CTES
from crewlens.plans.profiles_sql import ACTIVE_AFTER
from crewlens.plans.recommend_sql import STORED_DECISIONS_CTES
from crewlens.plans.tagging_sql import BAYES_CTES, bayes_probabilities_sql

TASKS_FROM_PAGES = f"""
WITH RECURSIVE {PAGES_CTES}, {WINNERS_CTES}
SELECT w.task_key, revision[1] AS page_id, w.* EXCLUDE (task_key, revision),
       employee_name AS assignee_name, project_name
FROM winners w JOIN named USING (revision)
"""

TASKS_AFTER_FEED_WITHOUT_IDS = f"""
WITH RECURSIVE {FEED_CTES}, {WINNERS_CTES}
SELECT task_key, changed_at, spent_seconds, project_code, assignee_code, status, issue_type, text,
       estimated_hours, skills, revision[1] AS last_delivery_id
FROM merged
"""

RECONCILED_TASKS_WITHOUT_IDS = f"""
WITH RECURSIVE paged AS (WITH {PAGES_CTES} FROM sent), delivered AS (WITH {FEED_CTES} FROM sent),
sent AS (
    SELECT [epoch_us(fetched_at), 0] || revision AS revision, paged.* EXCLUDE (revision)
    FROM paged
    JOIN (SELECT DISTINCT page_id, fetched_at FROM issue_pages) ON page_id = paged.revision[1]
    UNION ALL
    SELECT [epoch_us(fetched_at), 1, delivery_id], * EXCLUDE (revision, delivery_id, fetched_at)
    FROM delivered
), {WINNERS_CTES}
SELECT task_key, changed_at, spent_seconds, project_code, assignee_code, status, issue_type, text,
       estimated_hours, coalesce(['page', 'feed'][revision[2] + 1], 'store') AS source,
       revision[3] AS source_id
FROM merged
"""

EFFORT_MEANS_AFTER_FEED = f"""
WITH RECURSIVE {FEED_CTES}, {WINNERS_CTES}
SELECT project_code, assignee_code, count(*) AS n_tasks,
       avg(if(status = 'To Do', 0, spent_seconds)) / 3600 AS mean_hours
FROM merged
WHERE project_code IS NOT NULL AND assignee_code IS NOT NULL
GROUP BY ALL
"""

FEED_ACTIVITY = f"""
WITH RECURSIVE {FEED_CTES}, {WINNERS_CTES}
SELECT assignee_code, count(*) AS n_deliveries,
       min(changed_at) FILTER (year(changed_at) <> 9999) AS first_at,
       max(changed_at) FILTER (year(changed_at) <> 9999) AS last_at,
       coalesce(last_at > {ACTIVE_AFTER}, false) AS is_active
FROM named JOIN flat USING (revision)
WHERE assignee_code IS NOT NULL
GROUP BY assignee_code
"""

TASK_INTERVALS = f"""
WITH RECURSIVE {FEED_CTES}, {WINNERS_CTES},
states AS (
    SELECT task_key, delivery_id, fetched_at, status, assignee_code, project_code, spent_seconds,
           [status, assignee_code, project_code] AS state
    FROM named JOIN flat USING (revision)
    JOIN (SELECT DISTINCT delivery_id, fetched_at FROM issue_feed) ON delivery_id = revision[1]
),
numbered AS (
    SELECT *, sum(is_change::INT) OVER in_order::INT AS spell
    FROM (SELECT *, state IS DISTINCT FROM lag(state) OVER (
              PARTITION BY task_key ORDER BY fetched_at, delivery_id) AS is_change FROM states)
    WINDOW in_order AS (PARTITION BY task_key ORDER BY fetched_at, delivery_id)
),
spells AS (
    SELECT task_key, spell, status, assignee_code, project_code, min(fetched_at) AS valid_from,
           count(*) AS n_deliveries, list(spent_seconds ORDER BY fetched_at, delivery_id) AS logged
    FROM numbered GROUP BY ALL
)
SELECT task_key, spell, status, assignee_code, project_code, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, n_deliveries,
       logged[-1] - coalesce(lag(logged[-1]) OVER in_turn, logged[1]) AS added_seconds
FROM spells WINDOW in_turn AS (PARTITION BY task_key ORDER BY spell)
"""

HOURLY_FETCHES = f"""
WITH {PAGES_CTES}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_pages,
       count(*) - count(issues) AS n_failed, count(*) FILTER (http_status = 429) AS n_throttled,
       coalesce(sum(len(issues)), 0)::BIGINT AS n_issues
FROM pages
GROUP BY ALL
"""

ISSUE_TAGS = f"""
WITH RECURSIVE {FEED_CTES}, {FLAT_CTES}, {BAYES_CTES},
latest AS (
    SELECT issue_key, max(revision[1]) AS delivery_id, arg_max(text, revision[1]) AS text
    FROM flat
    WHERE issue_key <> ''
    GROUP BY issue_key
)
SELECT issue_key, delivery_id,
       coalesce(list(skill ORDER BY skill) FILTER (probability > 0.5), []) AS predicted
FROM latest LEFT JOIN ({bayes_probabilities_sql("latest", "issue_key")}) USING (issue_key)
GROUP BY ALL
"""

CAPACITY_LEDGER = f"""
WITH RECURSIVE {STORED_DECISIONS_CTES}
SELECT employee_code, month, count(*) AS n_proposals,
       coalesce(list(task_key ORDER BY turn) FILTER (admitted), []) AS admitted_tasks,
       arg_max(used_after, turn) AS reserved_hours
FROM decisions
GROUP BY ALL
"""
