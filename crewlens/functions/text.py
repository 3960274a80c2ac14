"""Tokenize text into words and terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.expressions import evaluate_once, or_empty_string

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TERM = r"[\p{L}\p{N}_]{2,}"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace without normalizing the words."""
    return F.regexp_extract_all(or_empty_string(text), F.lit(r"\S+"), 0)


def extract_terms(text: Column) -> Column:
    """Extract lowercased tokens of two or more Unicode letters, numbers or underscores."""
    return F.regexp_extract_all(F.lower(or_empty_string(text)), F.lit(_TERM), 0)


def term_counts(text: Column) -> Column:
    """Return term frequencies as a sorted array of ``(term, term_count)`` structs.

    Run-length encoding the sorted terms within each row avoids shuffling every occurrence.
    """

    def count_runs(terms: Column) -> Column:
        def get_run_end(term: Column, index: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(terms, index + 1)), index)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
                return F.struct(
                    F.get(terms, end).alias("term"),
                    length.cast("bigint").alias("term_count"),
                )

            return F.transform(run_ends, encode_run)

        return evaluate_once(
            F.array_compact(F.transform(terms, get_run_end)), encode_runs
        )

    return evaluate_once(F.sort_array(extract_terms(text)), count_runs)
