"""Shared document and word-splitting helpers for the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, struct

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def id_and_text(key: str, text: str) -> list[Column]:
    """Return the given columns as ``doc_id`` (bigint) and ``text`` (empty string if null)."""
    return [
        col(key).cast("bigint").alias("doc_id"),
        coalesce(text, lit("")).alias("text"),
    ]


def split_words(text: Column | str) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def wrap_rows_in_struct(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so ``columns`` can be added without name collisions."""
    return df.select(struct("*").alias("row"), *columns)
