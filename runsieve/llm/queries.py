"""Predefined queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha1,
    sha2,
    size,
    struct,
    transform,
)

from runsieve.llm import presets
from runsieve.llm.language_model import score_documents
from runsieve.llm.mixing import assign_cyclic_weights, plan_mix
from runsieve.llm.neighbours import build_index, find_nearest_neighbours
from runsieve.llm.quality import assess_quality
from runsieve.llm.secret_scan import RULES, CRF_KIND, find_secrets
from runsieve.llm.simhash import find_near_duplicates
from runsieve.llm.token_files import read_token_files, write_token_files
from runsieve.llm.urls import classify_urls, extract_path
from runsieve.llm.warc import read_archives, write_archives
from runsieve.operators.joins import Lookup, salted_join
from runsieve.sources.scratch import materialize, scratch_path
from runsieve.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(
        documents, presets.SHINGLE_WORDS, presets.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical of its peer group."""
    verdicts = assess_quality(read_table(spark, data_dir, "documents"))
    return verdicts.drop("n_lines", "n_capitals")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts, a digest of those matches, and all secret spans."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    rule_spans = F.filter("spans", lambda span: span.kind != CRF_KIND)
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in RULES],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the preset rules, falling back to host reputation.

    A page maps to the document whose id ends its URL path, and counts as bad if that document is
    labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = regexp_extract(extract_path("url"), r"/(\d+)(?:/|\.html)?\z", 1).try_cast(
        "bigint"
    )
    page_doc_ids = pages.select("url", doc_id.alias("doc_id")).dropna()
    labels = read_table(spark, data_dir, "labels")
    outcomes = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS is_bad")
    rule_array = array(*[struct(*map(lit, rule)) for rule in presets.URL_RULES])
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    return classify_urls(pages, rules, salted_join(page_doc_ids, outcomes, ["doc_id"]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the preset mix samples from each document, with its source's target."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, presets.SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest other vectors for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each record's payload size and digest."""
    archive_dir = scratch_path(spark, "archive")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_summary = struct(
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    records = materialize(
        read_archives(spark, archive_dir)
        .drop("url")
        .withColumn("payload", payload_summary)
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")

    join_keys = ["refers_to_record"]
    originals = responses.select("record_id", "page_id", "payload")
    originals = originals.toDF(*join_keys, "refers_to", "payload")
    revisited = originals.join(
        revisits.select(join_keys).distinct(), join_keys, "left_semi"
    ).distinct()
    resolved_revisits = Lookup(revisited, join_keys).join(revisits, "left")
    resolved_records = responses.unionByName(
        resolved_revisits, allowMissingColumns=True
    )
    return resolved_records.select("page_id", "payload.*", "record_type", "refers_to")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through token files and return their offsets, token counts and CRCs."""
    token_dir = scratch_path(spark, "tokens")
    encoder = presets.load_word_encoder(spark, presets.TOKEN_FILE_END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), token_dir, encoder)
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into training sequences with power-of-two lengths."""
    return presets.build_training_sequences(
        read_table(spark, data_dir, "documents")
    ).drop("ids")
