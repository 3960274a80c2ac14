"""Small test corpora. All texts, insults, addresses and notices in these tests are synthetic."""

from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crewlens.llm.tokenizing import vocabulary_path
from tests.support import assert_same_rows, frame, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "row",
        "node",
        "root",
        "size",
        "count",
        "kept",
        "score",
        "toxic",
        "quality",
        "words",
    ),
    *(
        "stratum",
        "template",
        "dropped",
        "length",
        "ids",
        "offset",
        "file",
        "tie",
        "_salt",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "ends with blanks  ",
    "it's they'll I'M  spaced   out \n\n  next\r\nline\ttab \n",
    "año naïve İstanbul ΣΟΦΟΣ 日本語 👩‍💻 é ́x a\xa0 b  c\x85d\x1ce 　 \0",
    "<|endoftext|> 12345 3.14 <|startoftext|>",
    "a" * 3001 + " " * 700 + "ab" * 900,
]


def prose(seed, n_words):
    """Generate text from random pseudo-words, with little vocabulary overlap between seeds."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def documents(texts, ids=None, langs=None):
    """Build a corpus DataFrame with extra columns to test name conflicts. IDs default to 0, 1, ..."""
    ids = ids or range(len(texts))
    langs = langs or [None] * len(texts)
    df = frame(DOCUMENTS_SCHEMA, list(zip(ids, texts, langs, strict=True)))
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents():
    """Return ``(ids, texts)`` with edge-case texts, a long text, duplicate rows and IDs, and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        "twice",
        "twice",
        "same id",
        "no id",
        None,
    ]
    return [*range(len(EDGE_CASE_TEXTS) + 1), -5, -5, -5, None, None], texts


def read_sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def make_reference_encoder(name):
    """Return a function that encodes a whole text in one ``tokenizers`` call and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_matches_sql(actual_df, query, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(query).to_arrow_table()
    assert_same_rows(
        rows(actual_df.select(expected.column_names)), expected.to_pylist()
    )
