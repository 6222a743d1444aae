"""Corpus preparation: from raw documents to token numbers, in five stages.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on, with the
columns of ``documents``; the last returns their tokens. Between stages the documents
are written and read again, so what an executor loses costs the stage at hand only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltide.llm.bpe import encode_documents
from dwelltide.llm.decontaminate import find_leaks
from dwelltide.llm.language_id import fit_languages, identify_languages
from dwelltide.llm.near_duplicates import link_documents
from dwelltide.llm.queries import read, tokenizer_file
from dwelltide.llm.substring_dedup import remove_repeats
from dwelltide.llm.tables import Workspace


def beside_text(docs: DataFrame) -> Column:
    """All columns but the text as one, ``row``, so that they may have any names."""
    return F.struct(*(c for c in docs.columns if c != "text")).alias("row")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those unlike every labelled language."""
    found = identify_languages(docs.select("text", beside_text(docs)), fit_languages(docs), keep=("text", "row"))
    return found.where("not rejected").select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = link_documents(docs, length=5, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand in several places out of the texts."""
    cut = remove_repeats(docs.select("doc_id", "text", beside_text(docs)), keep=("row",))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    leaks = find_leaks(docs, read(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token numbers of each document and their count."""
    return encode_documents(docs, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder ``root``."""
    space = Workspace(spark, "corpus")
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = space.keep(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
