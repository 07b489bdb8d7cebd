"""Default parameters shared by the built-in queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit

from runsieve.llm.packing import pack_documents
from runsieve.llm.tokens import TextEncoder

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Each rule is (host, path, action).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

VOCABULARY_FILE = "word_bpe_49k.json"
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2
SEQUENCE_LENGTH = 2048


def load_word_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the default tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(spark, f"{directory}/{VOCABULARY_FILE}", end_id, by_word=True)


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents with the defaults, adding each chunk's checksum and sequence ``offset``.

    Each chunk is its own sequence, so the offset is always 0.
    """
    encoder = load_word_encoder(documents.sparkSession, PACKING_END_ID)
    return pack_documents(documents, encoder, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("bigint").alias("offset"),
        "batch",
        "ids",
    )
