"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, folder of the source tables). Its result is stored
as Parquet below the shared checkpoint folder and read back as the next stage's documents, so
a lost executor costs no more than the stage under way. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.duplicates import duplicate_groups
from salesmart.llm.language import identify_languages
from salesmart.llm.mixing import mix_sources, mixed_documents
from salesmart.llm.packing import pack_examples
from salesmart.llm.quality import score_quality
from salesmart.session import stored

LEAST_QUALITY = 0.3
LEAST_SHARE = 0.5
LEAST_ALIKE = 80  # percent of shared word shingles that make two documents near-duplicates


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """Rename columns that an operator would replace by its own of the same name."""
    return docs.withColumnsRenamed({name: f"_own_{name}" for name in names})


def brought_back(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the given columns, those set aside under their own names again."""
    return rows.select(*(F.col(f"_own_{c}" if f"_own_{c}" in rows.columns else c).alias(c)
                         for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad; labelled documents teach what that is.

    Null and empty texts count as one empty line. Repeated rows fare alike.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    scored = score_quality(set_aside(docs, "quality_score"), labelled)
    return brought_back(scored.where(F.col("quality_score") >= LEAST_QUALITY), docs.columns)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a language, or with none that makes up half the text.

    Null texts and texts without a letter have no language. Repeated rows fare alike.
    """
    share = F.element_at("languages", F.col("lang_pred"))
    found = identify_languages(set_aside(docs, "languages", "lang_pred"), docs)
    return brought_back(found.where(share >= LEAST_SHARE), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by all their columns, so different texts that share an id, or have
    none, are documents of their own. A null id comes last; of a row repeated whole one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), LEAST_ALIKE)
    ids = rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("_first"))
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(ids, "_row")
            .groupBy("component_id").agg(F.min("_first").alias("_first")).select("_first._row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until the sources have their target weights.

    A null source is a source of its own; documents without words are left out.
    """
    held = set_aside(docs, "size", "source_size", "target", "takes")
    return brought_back(mixed_documents(mix_sources(held, cut_last=False), held.columns), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences of 1024 tokens."""
    return pack_examples(docs.select("doc_id", "text"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language ID", keep_identified_languages),
    ("MinHash near-dedup", keep_one_of_each_group),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take all documents through every stage; returns the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "pipeline")
    return docs
