"""Run the corpus operators with production settings on the `documents` and `pages` datasets in a data directory.

Large output values are hashed so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size, trim

from yardbook.llm import (
    bpe,
    exact_dedup,
    html_text,
    languages,
    packing,
    quality,
    simhash,
    substring_dedup,
    token_files,
)
from yardbook.llm.documents import collapse_whitespace, sanitize_text
from yardbook.llm.tokens import BroadcastTokenizer
from yardbook.scratch import new_folder
from yardbook.sources.feeds import read_dataset

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
N_FOLDS = 5


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return html_text.extract_text(read_dataset(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    docs = read_dataset(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, BroadcastTokenizer(spark, BYTE_TOKENIZER), END_ID
    )
    ids_crc32 = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged as `held_out`."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    docs = read_dataset(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    model = languages.fit_languages(docs.filter(~col("held_out")))
    return languages.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "mixture"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.find_duplicates(read_dataset(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, then read them back and list the stored documents."""
    output_dir = output_dir or new_folder(spark, "tokens")
    docs = read_dataset(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, BroadcastTokenizer(spark, WORD_TOKENIZER), END_ID, output_dir
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of 20 or more words, and return counts and a hash of each remaining text."""
    deduped_df = substring_dedup.remove_duplicate_substrings(
        read_dataset(spark, data_dir, "documents")
    )
    normalized_text = trim(collapse_whitespace(sanitize_text()))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_dataset(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.assess_documents(read_dataset(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and hashes of its ids and decoded text."""
    docs = read_dataset(spark, data_dir, "documents")
    return bpe.encode_documents(
        docs, BroadcastTokenizer(spark, BYTE_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
