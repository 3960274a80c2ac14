"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_BYTES = 4

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_key() -> Column:
    """Build ``doc``, a non-null join key made of the document id and a hash of its text."""
    return F.struct(doc_id(), F.xxhash64(sanitized_text()).alias("text_hash")).alias(
        "doc"
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs_df.select(doc_id(), sanitized_text())


def split_words(text: Column | str) -> Column:
    """Split text into the matches of ``WORD_PATTERN``, several times faster than the regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def wrap_in_struct(df: DataFrame, *keys: Column) -> DataFrame:
    """Select ``keys`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(*keys, F.struct("*").alias("row"))


def id_count(ids: Column | str) -> Column:
    """Count the token ids packed in a binary value."""
    return (F.octet_length(ids) / ID_BYTES).cast("long")


def id_array(ids: Column | str) -> Column:
    """Unpack the token ids in a binary value into an array of longs."""

    def parse_id(hex_digits: Column) -> Column:
        big_endian = F.concat(
            *(F.substring(hex_digits, pos, 2) for pos in (7, 5, 3, 1))
        )
        return F.conv(big_endian, 16, 10).cast("long")

    return F.transform(F.regexp_extract_all(F.hex(ids), F.lit(".{8}"), 0), parse_id)
