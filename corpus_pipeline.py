"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept. Its result is written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.llm.decontamination import drop_contaminated
from adlytics.llm.jobs import graded
from adlytics.llm.packing import pack_texts
from adlytics.llm.repeated_lines import drop_repeated_lines
from adlytics.llm.shared import stored
from adlytics.llm.similarity_join import similar_groups


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good."""
    return graded(spark, docs, tables_dir).where("tail_probability >= 0.5").select(*docs.columns)


def drop_line_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that many documents share in one of them only."""
    shortened = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        shortened = shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shortened.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: the smallest id's, if any has an id.

    Ids may be missing or repeated, so each row gets a number of its own, which
    is stored because it could differ if it were computed again.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = stored(numbered, "numbered-documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("missing"), "doc.doc_id", "row")
    groups = similar_groups(rows.select(key.alias("key"), "doc.text"), doc_id="key")
    return rows.join(groups.where("component_id = doc_id").select("doc_id.row"), "row", "left_semi").select("doc.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place what is left into training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_line_repeats),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
