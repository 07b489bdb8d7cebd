"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runsieve.sources.tables import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names used internally by the operators and their helpers.
CLASHING_NAMES = """
    row fingerprint text_hash content groups kept x size draw copies target weight spans ids task
    start length score held_out host path rule record_id vector col _salt _right_doc_id
""".split()

_SYLLABLES = {
    "en": "th er an on re in ed nd ha at".split(),
    "de": "sch ung keit ver lich über".split(),
}


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, text = random.Random(seed), ""
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        text += (word.title() if text[-2:-1] in ("", ".") else word) + separator
    return text.strip()


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words_in(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


# Covers nulls in every column; empty, blank and very long texts; and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (1000, None, "en", "web"),
    (1001, "", "en", "web"),
    (1002, " \t\r\n\v\f ", None, None),
    (1003, "One", "en", None),
    (1004, "two WORDS", None, "web"),
    (1005, "ÉCOLE Ünï codé 漢字 🙂 \x00\x1c\x85 J̌ <|endoftext|> it's", "fr", "Ω"),
    (1006, generate_text(1006, 30_000), "en", "web"),
    (1007, generate_text(1007), "en", "books"),
    (1007, generate_text(1007), "en", "books"),
    (1008, generate_text(1008), "en", "books"),
    (1008, "too short", "en", "books"),
    (1009, generate_text(1008), "en", "web"),
    (None, generate_text(1010), "en", "web"),
    (None, generate_text(1011), "en", None),
    (None, None, None, None),
    (-5, generate_text(1012), "en", "web"),
]


def make_clean_rows(count: int) -> list[tuple]:
    """Generate clean document rows in two languages, with half from a single source."""
    sources = ["web", "books", "web", "news", "web", "wiki"]
    languages = [("en", "de")[doc_id % 5 == 0] for doc_id in range(count)]
    return [
        (
            doc_id,
            generate_text(doc_id, 40 + doc_id * 37 % 200, lang),
            lang,
            sources[doc_id % 6],
        )
        for doc_id, lang in enumerate(languages)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    return with_clashing_columns(create_local_df(spark, rows, SCHEMA))
