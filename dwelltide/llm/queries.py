"""The corpus operators applied to the ``documents``, ``pages``, ``benchmark`` and
``labels`` tables of a folder, each with its production settings and over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.llm import (
    bpe, decontaminate, exact_dedup, html_text, language_id, licenses, near_duplicates,
    quality_model, quality_rules, substring_dedup, token_alignment, warc,
)
from dwelltide.llm.labelled import documents_with, id_remainder
from dwelltide.session import run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, byte-level BPE by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from a model that has not seen a fixed quarter."""
    docs = read(spark, root, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that 35-word repeats cover, and a digest of the words left."""
    left = substring_dedup.remove_repeats(read(spark, root, "documents"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return html_text.extract_main_text(read(spark, root, "pages")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or reordered, with the item and its coverage."""
    return decontaminate.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token numbers and decoded text."""
    coded = bpe.encode_documents(read(spark, root, "documents"), tokenizer_file())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan_licences(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen a fixed fifth of the labels."""
    docs, held_out = read(spark, root, "documents"), id_remainder("doc_id", 5) == 0
    model = quality_model.fit_quality(docs, read(spark, root, "labels").where(~held_out))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document; all labelled good documents are the trusted corpus."""
    docs = read(spark, root, "documents")
    good = read(spark, root, "labels").where("quality = 1").select("doc_id").distinct()
    return quality_rules.judge_documents(docs, documents_with(docs, good))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document whose three-word shingles are nine tenths alike."""
    return near_duplicates.link_documents(read(spark, root, "documents"), length=3, percent=90)


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back and describe each record."""
    folder = run_folder(spark, "archive")
    warc.write_archive(read(spark, root, "pages"), folder)
    header = F.col("header")
    return warc.read_archive(spark, folder).select(
        warc.page_number(warc.header_value(header, "WARC-Record-ID")).alias("page_id"),
        "payload_bytes", "payload_digest", warc.header_value(header, "WARC-Type").alias("record_type"),
        warc.page_number(warc.header_value(header, "WARC-Refers-To")).alias("refers_to"), "verified")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under two tokenizers, and how usual their links are."""
    return token_alignment.align_documents(read(spark, root, "documents"), tokenizer_file(),
                                           tokenizer_file("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts; the one with the largest id stays."""
    return exact_dedup.mark_copies(read(spark, root, "documents"), keep="largest")
