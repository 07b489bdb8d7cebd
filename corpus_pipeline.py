"""Pipeline from raw documents to training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve their input columns, including extra ones. Every stage
returns empty output for empty input, and texts of any length are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runsieve.llm import presets
from runsieve.llm.frames import materialize_and_clean_up
from runsieve.llm.mixing import assign_cyclic_weights, mix_sources
from runsieve.llm.quality import drop_low_quality
from runsieve.llm.secret_scan import redact_secrets
from runsieve.llm.simhash import drop_near_duplicates
from runsieve.llm.text import wrap_rows_in_struct
from runsieve.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers for their language and source.

    A null language or source forms its own group. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, presets.SHINGLE_WORDS, presets.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` where the text changed.

    All rows are preserved, including duplicates, and null text stays null.
    """
    redacted = redact_secrets(wrap_rows_in_struct(docs, col("text")))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("text") != col("row.text"), updated_row).otherwise(col("row"))
    return redacted.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words.

    Upsampled copies keep their ``doc_id``, and rows that already share an id are sampled together.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, presets.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into sequences of token ids.

    A null or empty text produces one sequence containing only the end token id.
    """
    return presets.build_training_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialized in the shared directory and deleted once the next is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage_fn) = stages
        return materialize_and_clean_up(
            spark, lambda: stage_fn(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
