"""Ready-to-run jobs over a folder of corpus tables, one per operator.

Each reads its table (`documents`, `pages`, `embeddings`, `benchmark`,
`conversations`) whole and returns one row per document, page, query or
message.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.llm import chat, decontaminate, divergence, language, mixing, nearest, neardup, pieces, repeats, search, suffix_tree, tokens, warc
from civicdesk.sources.tables import read_table

END_ID = 2


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's JSON, from `folder` or else the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def piece_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A sentence piece model, from `folder` or else the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def _fold(count: int) -> Column:
    """A document's fold by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    documents = read_table(spark, folder, "documents")
    model = language.train(documents.where(_fold(5) != 0))
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items' digest."""
    found = decontaminate.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near copies it belongs to; the smallest id of each is kept."""
    found = neardup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, similarity_percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token files, and read each one's place, length and checksum back from them."""
    segments = tokens.write_tokens(read_table(spark, folder, "documents"), tokenizer_definition(), END_ID)
    return tokens.read_token_digests(segments)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, and describe the records read back through the index."""
    captures = warc.write_archives(read_table(spark, folder, "pages"))
    found = warc.read_archives(warc.write_index(captures))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest inner products of every hundredth vector with all others."""
    return nearest.largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of every conversation with its repaired role and its part of the rendered text."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree and under word frequencies, learned from six sevenths."""
    scored = suffix_tree.score_documents(read_table(spark, folder, "documents"), _fold(7) != 2)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), *columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes that an earlier one holds are removed."""
    left = repeats.without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's sentence pieces and of the text decoded from them."""
    encoded = pieces.encode_texts(read_table(spark, folder, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that stand out in each source."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return search.search_corpus(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
