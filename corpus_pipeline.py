"""From raw documents to token files: filter, remove near copies and test questions, mix, encode.

    python -c "import corpus_pipeline as p; p.run(spark, 'folder with the tables')"

Every stage works on all documents that the stage before it kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, stored, where_computed
from tallyho.llm.mixture import mix
from tallyho.llm.quality import judge
from tallyho.llm.similar_documents import group_similar
from tallyho.llm.templates import find_items
from tallyho.llm.token_files import encode_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # Packed, a document's own columns are safe from those of the verdict.
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return where_computed(judge(packed, read_table(spark, sf_dir, "labels")), "kept").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    copies = group_similar(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target shares."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and where each document lies in them."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
