"""From raw documents to packed token ids, in five stages.

Each stage takes the documents that the one before kept and returns a table;
``run`` writes every stage's result to the shared folder before the next
reads it, so a lost executor repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourcost.llm.decontamination import drop_contaminated
from labourcost.llm.mixing import cycled_weights, mixed_documents
from labourcost.llm.near_duplicates import drop_near_duplicates
from labourcost.llm.packing import pack_documents
from labourcost.llm.quality_rules import keep_good_documents
from labourcost.llm.stored import stored, table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold to the quality rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    mixed = mixed_documents(docs, cycled_weights(docs, SOURCE_WEIGHTS))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids packed into rows of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing sources to target weights", mixing),
    ("token-ID / binary output", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed rows."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.split()[0].lower())
    return docs
