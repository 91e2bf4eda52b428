"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import fold
from salesmart.llm.duplicates import duplicate_groups
from salesmart.llm.language import identify_languages
from salesmart.llm.maintext import main_text
from salesmart.llm.mixing import mix_sources
from salesmart.llm.neighbours import link_vectors
from salesmart.llm.packing import pack_examples
from salesmart.llm.quality import score_quality
from salesmart.llm.scoring import score_texts
from salesmart.llm.search import nearest_vectors
from salesmart.llm.sharding import assign_shards
from salesmart.llm.tokencount import token_count


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents to 16 shards whose row counts are at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by cycling weights takes from each document, and their shards."""
    mix = mix_sources(read(spark, source_dir, "documents").select("doc_id", "text", "source"))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, t: total + t["words"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "takes")


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every whole document, and whether they exceed a context of 4096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (read(spark, source_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                    .alias("n_bytes"), token_count(F.col("text"), model).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_examples(read(spark, source_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def link_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with the same label."""
    return link_vectors(read(spark, source_dir, "embeddings"))


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return nearest_vectors(read(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def group_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their five-word shingles."""
    return duplicate_groups(read(spark, source_dir, "documents"))


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that models may learn from: those outside the held-out fifth."""
    return read(spark, source_dir, "documents").where(fold(F.col("doc_id")) != 0)


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, with its share of the text."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = identify_languages(docs, _labelled(spark, source_dir))
    share = F.coalesce(F.element_at("languages", F.col("lang_pred")), F.lit(0.0))
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred",
                        F.least(share, F.lit(1.0)).alias("score"))


def score_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document as a score and a decision."""
    labels = read(spark, source_dir, "labels").select("doc_id", "quality")
    labelled = _labelled(spark, source_dir).select("doc_id", "text").join(labels, "doc_id")
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    score = F.col("quality_score")
    return score_quality(docs, labelled).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"))


def score_document_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them."""
    return (score_texts(read(spark, source_dir, "documents"), fold(F.col("doc_id")) != 1)
            .select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score"))


def extract_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page, without what surrounds it."""
    pages = read(spark, source_dir, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
