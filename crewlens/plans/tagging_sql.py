"""DuckDB SQL for naive Bayes, the only skill classifier with a closed-form solution."""

from crewlens.plans.labels_sql import LABELLED_EXAMPLES
from crewlens.plans.text_sql import vocabulary_sql, weights

BAYES_CTES = f"""
examples AS MATERIALIZED (SELECT *, row_number() OVER () AS example FROM ({LABELLED_EXAMPLES})),
vocabulary AS ({vocabulary_sql("examples", "example")}),
classes AS (
    SELECT skill, has, count(*) FILTER (list_contains(skills, skill) = has) / count(*) AS prior
    FROM (SELECT DISTINCT unnest(skills) AS skill FROM examples), (VALUES (true), (false)) c(has),
         examples
    GROUP BY ALL
),
likelihoods AS (
    SELECT skill, has, term, ln(mass / sum(mass) OVER (PARTITION BY skill, has)) AS log_likelihood
    FROM (
        SELECT skill, has, term, 1 + sum(if(list_contains(skills, skill) = has, weight, 0)) AS mass
        FROM ({weights("examples", "example")}) JOIN examples USING (example), classes
        GROUP BY ALL
    )
)"""


def bayes_probabilities_sql(source_table: str, key_col: str) -> str:
    """Build SQL for the probability of each skill per text. Requires ``BAYES_CTES``."""
    return f"""
    SELECT {key_col}, skill, sum(score) FILTER (has) / sum(score) AS probability
    FROM (
        SELECT {key_col}, skill, has,
               prior * exp(coalesce(evidence - max(evidence) OVER (PARTITION BY {key_col}, skill), 0))
                   AS score
        FROM (SELECT {key_col}, classes.* FROM {source_table}, classes)
        LEFT JOIN (
            SELECT {key_col}, skill, has, sum(weight * log_likelihood) AS evidence
            FROM ({weights(source_table, key_col)}) JOIN likelihoods USING (term)
            GROUP BY ALL
        ) USING ({key_col}, skill, has)
    )
    GROUP BY ALL"""


BAYES_SCORES = f"""
WITH {BAYES_CTES}
SELECT *, probability > 0.5 AS predicted FROM ({bayes_probabilities_sql("tasks", "task_key")})
"""
