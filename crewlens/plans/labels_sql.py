"""DuckDB reference queries for the manual label jobs."""

from crewlens.plans.effort_sql import FACTS_CTES
from crewlens.plans.ingest_sql import CLOCK_TIMESTAMP


def sorted_set_sql(list_expr: str) -> str:
    """Build a SQL expression that deduplicates and sorts a list, dropping empty strings."""
    return f"list_sort(list_distinct(list_filter(coalesce({list_expr}, []), lambda s: s <> '')))"


def skill_names_sql(skills_expr: str) -> str:
    """Build a SQL expression for the sorted, distinct names in a list of skill structs."""
    return sorted_set_sql(f"list_transform({skills_expr}, lambda entry: entry.skill)")


LABEL_SETS_CTES = f"""
label_sets AS (
    SELECT task_key, {sorted_set_sql("flatten(list(string_split(skills, '|')))")} AS truth
    FROM task_labels
    GROUP BY task_key
)"""

PAIRS_CTES = f"""{LABEL_SETS_CTES},
evaluated AS (
    SELECT task_key, project_code, truth, {skill_names_sql("skills")} AS predicted
    FROM tasks JOIN label_sets USING (task_key)
),
cells AS (
    SELECT *, list_contains(truth, skill) AS is_true,
           list_contains(predicted, skill) AS is_predicted
    FROM evaluated, (SELECT DISTINCT unnest(truth || predicted) AS skill FROM evaluated)
)"""

_METRICS = """
    count(*) AS n_cells,
    count(*) FILTER (is_true AND is_predicted) AS tp,
    count(*) FILTER (is_predicted AND NOT is_true) AS fp,
    count(*) FILTER (is_true AND NOT is_predicted) AS fn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS micro_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS micro_recall,
    coalesce(tp / nullif(tp + fp + fn, 0), 0) AS micro_jaccard,
    coalesce((fp + fn) / nullif(n_cells, 0), 0) AS hamming_loss"""

HAND_LABELS = """
SELECT nullif(task_key, '') AS task_key,
       coalesce(string_split(nullif(skills, ''), '|'), []) AS skills
FROM task_labels
"""

MISSING_LABEL_KEYS = """
SELECT l.task_key,
       CASE WHEN t.task_key IS NOT NULL THEN 'no_text'
            WHEN l.task_key = '' THEN 'no_key' ELSE 'no_task' END AS reason,
       count(*) AS n_lines
FROM (SELECT coalesce(task_key, '') AS task_key FROM task_labels) l
LEFT JOIN tasks t ON t.task_key = l.task_key
WHERE t.text IS NULL
GROUP BY ALL
"""

LABELLED_EXAMPLES = f"""
SELECT task_key, text, {sorted_set_sql("string_split(l.skills, '|')")} AS skills
FROM task_labels l JOIN tasks USING (task_key)
WHERE text IS NOT NULL
"""

SKILL_INDICATORS = f"""
WITH {LABEL_SETS_CTES},
labelled AS (
    SELECT task_key, truth FROM label_sets JOIN tasks USING (task_key) WHERE text IS NOT NULL
),
vocabulary AS (SELECT DISTINCT unnest(truth) AS skill FROM labelled)
SELECT task_key, skill, (dense_rank() OVER (ORDER BY skill) - 1)::INT AS skill_index,
       list_contains(truth, skill)::INT AS y
FROM labelled, vocabulary
"""

LABEL_STRATA = f"""
SELECT task_key, coalesce(first(skill ORDER BY n, skill) FILTER (y = 1), '') AS stratum
FROM (SELECT *, sum(y) OVER (PARTITION BY skill) AS n FROM ({SKILL_INDICATORS}))
GROUP BY task_key
"""

APPLIED_TASK_SKILLS = f"""
WITH {FACTS_CTES}, {LABEL_SETS_CTES}
SELECT task_key,
       if(len(truth) > 0, list_transform(truth, lambda s: {{
           'skill': s, 'hours': actual_hours, 'modified_at': TIMESTAMP '2025-06-30'
       }}), skills) AS skills,
       if(len(truth) > 0, {CLOCK_TIMESTAMP}, modified_at) AS modified_at,
       coalesce(len(truth) > 0, false) AS replaced
FROM facts LEFT JOIN label_sets USING (task_key)
"""

MULTILABEL_METRICS = f"""
WITH {PAIRS_CTES}
SELECT coalesce(skill, '') AS skill, {_METRICS} FROM cells GROUP BY ROLLUP (skill)
"""

TAG_QUALITY_SPREAD = f"""
WITH {PAIRS_CTES},
per_project AS (SELECT {_METRICS} FROM cells WHERE project_code IS NOT NULL GROUP BY project_code)
SELECT metric, count(*) AS n_projects, min(value) AS lowest, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS highest
FROM per_project
UNPIVOT (value FOR metric IN (micro_precision, micro_recall, micro_jaccard, hamming_loss))
GROUP BY metric
"""
