"""Prepare a corpus for training: from raw documents to token files.

The stages keep documents in a known language, one of each group of near
copies, and none that repeats benchmark passages; they mix the sources to
target weights and write the rest as compressed token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.llm import decontaminate, jobs, language, mixing, neardup, tokens
from civicdesk.session import staged
from civicdesk.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in `dropped`; null ids stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that resemble no learned language more than the others."""
    found = language.identify(docs, language.train(docs), names=("__language", "__score"))
    kept = (F.col("__language") != language.UNDETERMINED) & (F.col("__score") >= LEAST_LANGUAGE_SCORE)
    return found.where(kept).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, neardup.near_duplicates(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    overlap = decontaminate.benchmark_overlap(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, overlap.where(decontaminate.contaminated()))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight says."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents into token files; returns each one's place, length and checksum as read back."""
    return tokens.read_token_digests(tokens.write_tokens(docs, jobs.tokenizer_definition(), jobs.END_ID))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder, each to what the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
