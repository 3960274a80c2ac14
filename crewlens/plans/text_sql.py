"""DuckDB queries that define the expected output of the text jobs."""

from crewlens.plans.effort_sql import FACTS_CTES

HISTORY_CTES = f"""{FACTS_CTES},
history AS (
    FROM facts
    WHERE skills IS NOT NULL
      AND assignee_code IN (SELECT employee_code FROM employees WHERE skills IS NOT NULL)
)"""


def term_counts_sql(source_table: str, key_col: str) -> str:
    """Build SQL that counts the occurrences of each term in each text of a table."""
    tokens_sql = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')"
    return f"""
    SELECT {key_col}, term, count(*) AS term_count
    FROM (SELECT {key_col}, unnest({tokens_sql}) AS term FROM {source_table})
    GROUP BY ALL"""


def vocabulary_sql(source_table: str, key_col: str) -> str:
    """Build SQL for a table's vocabulary, with each term's count, frequency rank and IDF."""
    return f"""
    SELECT term, sum(term_count)::BIGINT AS occurrences,
           row_number() OVER (ORDER BY occurrences DESC, term)::INT AS term_rank,
           ln((1 + (SELECT count(*) FROM {source_table})) / (1 + count(*))) + 1 AS idf
    FROM ({term_counts_sql(source_table, key_col)})
    GROUP BY term"""


def weights(source_table: str, key_col: str) -> str:
    """Build SQL for each text's L2-normalized TF-IDF weights. Requires a ``vocabulary`` table."""
    return f"""
    SELECT *,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY {key_col})) AS weight
    FROM ({term_counts_sql(source_table, key_col)}) JOIN vocabulary USING (term)"""


EXACT_TERM_OCCURRENCES = (
    f"SELECT term, occurrences FROM ({vocabulary_sql('tasks', 'task_key')})"
)

TASK_TFIDF = f"""
WITH vocabulary AS ({vocabulary_sql("tasks", "task_key")})
SELECT task_key, term, term_count, weight FROM ({weights("tasks", "task_key")})
"""

HISTORY_TOP_TERM_WEIGHTS = f"""
WITH {HISTORY_CTES},
vocabulary AS (FROM ({vocabulary_sql("history", "task_key")}) WHERE term_rank <= 250)
SELECT task_key, term, term_rank, weight FROM ({weights("history", "task_key")})
"""
