"""The corpus operators as queries over a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourcost.llm.decontamination import find_benchmark_items
from labourcost.llm.language_id import predict_language
from labourcost.llm.license_scan import STATEMENTS, scan_licenses
from labourcost.llm.line_dedup import drop_repeated_lines
from labourcost.llm.mixing import cycled_weights, mix_report
from labourcost.llm.near_duplicates import near_duplicate_groups
from labourcost.llm.packing import pack_documents
from labourcost.llm.quality_classifier import score_quality
from labourcost.llm.quality_rules import judge_quality
from labourcost.llm.source_divergence import source_divergence
from labourcost.llm.stored import table
from labourcost.llm.suffix_tree_lm import score_texts

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_documents(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to cycled weights."""
    docs = table(spark, data_dir, "documents")
    return mix_report(docs, cycled_weights(docs, SOURCE_WEIGHTS))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place."""
    return find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    judged = judge_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counts = [F.col(f"_measures.{n}").alias(n) for n in names]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("document.doc_id", *counts, "_kept").select(
        "doc_id", *names, failed.alias("base_failed"), (~failed & F.col("_kept")).alias("kept")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them are held out from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return predict_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them are held out from learning."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(table(spark, data_dir, "documents"), labels, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that occur elsewhere, exactly or nearly."""
    return drop_repeated_lines(table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language model score of every document; a seventh of them are held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(table(spark, data_dir, "documents"), ~held_out).select("*", held_out.alias("held_out"))


def license_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements and all licences worded in every document, and the share of its words that word them."""
    found = scan_licenses(table(spark, data_dir, "documents"))
    places = F.filter(F.arrays_zip("templates", "labels", "starts"), lambda place: place["templates"] < len(STATEMENTS))
    found = found.select("*", F.explode(F.array(places)).alias("stated"))

    def listed(labels: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("stated").cast("bigint").alias("n_base"),
        F.array_min("stated.starts").alias("first_word"),
        F.array_max("stated.starts").alias("last_word"),
        listed("stated.labels").alias("base_labels"),
        listed("labels").alias("labels"),
        F.coalesce(F.try_divide("covered_words", "n_words"), F.lit(0.0)).alias("score"),
    )


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(table(spark, data_dir, "documents"))
