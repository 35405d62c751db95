"""Corpus operators configured with production settings, exposed as functions of `(spark, data_dir)`.

The data directory contains the Parquet tables `documents`, `pages`, `labels` and `benchmark`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from shelfcast.llm.decontamination import flag_contaminated
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.html_extraction import extract_main_text, fit_block_classifier
from shelfcast.llm.language_model import fit_language_model, score_documents
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.mixing import MixSettings, plan_mix
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from shelfcast.llm.warc import read_archives, resolve_revisits, write_archives
from shelfcast.session import new_workspace_path

DEDUP_KEEP_POLICY = "largest"
TRAINING_MIX = MixSettings(weights=(5, 2, 1), budget=1.5, max_epochs=2)
# License names whose occurrences are counted in the license report.
BASE_LICENSE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in `data_dir`, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a model fit on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, fit_language_model(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back with verification, and return each page's record metadata."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_workspace_path(spark, "archives")
    )
    records = resolve_revisits(read_archives(archives))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the newest document (largest id) as kept."""
    duplicates = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), DEDUP_KEEP_POLICY
    )
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    duplicates = find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return duplicates.select("doc_id", fingerprint, "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and terms, with the count and range of `BASE_LICENSE_PHRASES` matches."""
    base_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(*BASE_LICENSE_PHRASES)
    )
    scans = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_notices
    )
    return scans.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest coverage in each."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, and the `shard:position` of each use."""
    usage = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).usage()
    locations = transform(
        "places", lambda location: concat_ws(":", location.shard, location.position)
    )
    return usage.withColumn("places", array_join(locations, ","))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and the SHA-256 of its remaining words, space-joined."""
    cleaned = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", "n_removed", digest, size("spans").alias("n_repeats")
    )
