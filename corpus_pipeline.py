"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve their input columns.
The first stage drops null texts and the second drops duplicate rows. When run standalone, each stage handles
nulls, ties, duplicates and extra columns as documented by its operator in `yardbook.llm`.
Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from yardbook.llm import exact_dedup, languages, packing, simhash, substring_dedup
from yardbook.llm.queries import BYTE_TOKENIZER, END_ID
from yardbook.llm.tokens import BroadcastTokenizer
from yardbook.scratch import materialize, releasing_shuffles
from yardbook.session import build_session
from yardbook.sources.feeds import read_dataset


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and drop documents with an unknown language or no letters."""
    return languages.filter_by_language(docs, languages.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest ID."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the document with the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings, update `n_chars`, and drop documents whose words were all removed."""
    metadata_struct = struct("*").withField("text", lit(""))
    deduped_df = substring_dedup.remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata_struct.alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    has_words_left = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return deduped_df.filter(has_words_left).select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return chunks of token IDs assigned to 2,048-token sequences."""
    chunks_df = packing.pack_documents(
        docs, BroadcastTokenizer(spark, BYTE_TOKENIZER), END_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`, materializing each result as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with releasing_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
