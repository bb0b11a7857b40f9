"""Queries over the text tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.llm.collocations import find_collocations
from adlytics.llm.credential_grammar import find_secrets, learn_formats
from adlytics.llm.decontamination import benchmark_passages
from adlytics.llm.exact_index import exact_copies
from adlytics.llm.language_model import train_bigram_model
from adlytics.llm.ordinal_quality import grade_texts, train_quality_model
from adlytics.llm.packing import pack_texts
from adlytics.llm.perspectives import rotate_perspectives
from adlytics.llm.repeated_lines import drop_repeated_lines
from adlytics.llm.rule_cascade import apply_rules
from adlytics.llm.similarity_join import similar_groups
from adlytics.llm.tokenizer_alignment import align_tokenizers
from adlytics.llm.url_templates import HostRule, judge_urls

URL_RULES = (
    HostRule("allow", "com"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)
#: Grades of a text: toxic, poor, good.
GRADES = 3


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7))
    docs = docs.withColumn("held_out", F.coalesce(fold == 2, F.lit(False)))
    model = train_bigram_model(docs.where("NOT held_out"))
    return model.score(docs, keep=("doc_id", "held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("log10_prob_add_one").alias("base_score"), F.col("log10_prob").alias("score"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets, by known patterns and by learned formats."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_formats(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    known = listed(F.filter("secrets", lambda x: x.kind != "format"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(known, 256).alias("base_sha256"), listed("secrets").alias("spans"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation from each speaker's point of view, with training masks."""
    return rotate_perspectives(_read(spark, tables_dir, "conversations"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = apply_rules(_read(spark, tables_dir, "documents"), report=measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept", "failed_rule")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that copy or paraphrase benchmark items."""
    return benchmark_passages(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def graded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add expected_grade and tail_probability, the chance that a text is good."""
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    ratings = _read(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))
    return grade_texts(docs, train_quality_model(docs, ratings, GRADES))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is more likely good than not."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return graded(spark, docs, tables_dir).select(
        "doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by host rules and path templates."""
    return judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents placed into training sequences of several lengths."""
    return pack_texts(_read(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(_read(spark, tables_dir, "documents"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses as repeats, and a digest of the rest."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each set of identical ones."""
    return exact_copies(_read(spark, tables_dir, "documents"))


def tokenizer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a word-piece tokenizer line up in each document.

    Their files lie in the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(_read(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return find_collocations(_read(spark, tables_dir, "documents"))
