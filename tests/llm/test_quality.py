from __future__ import annotations

import base64
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    split_words,
)
from tests.support import bag, collect_as_dicts
from yardbook.llm import quality, queries

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeat = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def generate_noise(n_words: int) -> str:
    """Generate space-separated words of Base85-encoded random bytes."""
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def generate_boilerplate(n_lines: int) -> str:
    return "".join(f"item {i} is available\n" for i in range(n_lines))


def test_edge_case_metrics_match_brute_force(spark):
    threshold_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = [
        *EDGE_CASE_ROWS,
        (80, "x\n \nx\r\nx\n \n#*$%&|<>"),
        (81, threshold_text),
        (82, threshold_text.removesuffix(" 39")),
    ]
    assessed_df = quality.assess_documents(create_documents_df(spark, rows))
    assert bag(assessed_df, *METRIC_COLUMNS) == bag(
        brute_force_metrics(*row) for row in rows
    )
    assert assessed_df.filter("kept IS NULL OR base_failed AND kept").count() == 0
    assert quality.assess_documents(create_documents_df(spark)).count() == 0


def test_quality_rules_assign_expected_rejection_reasons(spark):
    expected_reasons = {
        generate_prose(1, n_words): None for n_words in (12, 50, 300, 20_000)
    } | {
        "too few words": "too_short",
        "buy now " * 50: "repeated_words",
        generate_boilerplate(300): "repetitive",
        generate_noise(200): "incompressible",
        generate_boilerplate(200) + generate_noise(200): "odd_chunks",
    }
    assessed_df = quality.apply_quality_rules(
        quality.compute_metrics(
            create_documents_df(spark, enumerate(expected_reasons))
        ),
        quality.CompressionBands.for_prose(),
    )
    assert bag(assessed_df, "doc_id", "reason") == bag(
        enumerate(expected_reasons.values())
    )


def test_rejects_long_document_with_low_quality_block(spark):
    # Synthetic prose, deliberately corrupted by inserting one repetitive or encoded block in the middle.
    clean_text = generate_prose(1, 20_000)
    low_quality_texts = [
        base64.b64encode(random.Random(0).randbytes(len(clean_text))).decode(),
        "a" * len(clean_text),
        generate_boilerplate(6000),
    ]
    blocks = [
        text[: len(clean_text) * percent // (100 - percent)]
        for text in low_quality_texts
        for percent in (12, 20, 45)
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            clean_text[:40_000] + block + clean_text[40_000:] for block in ["", *blocks]
        ),
    )
    for bands in (
        quality.CompressionBands.calibrated(),
        quality.CompressionBands.for_prose(),
    ):
        assessed_df = quality.assess_documents(docs_df, bands)
        assert bag(assessed_df, "doc_id", "base_failed", "kept") == bag(
            (doc_id, False, doc_id == 0) for doc_id in range(10)
        )


def test_keeps_long_document_with_other_script_passage_or_short_noise_block(spark):
    # Synthetic prose followed by a synthetic quotation or attachment.
    passages = [
        generate_prose(2, 2500, "етаоинсхрдлу"),
        generate_prose(2, 1500, "あいうえおかきくけこさし"),
        generate_noise(100),
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(f"{generate_prose(1, 20_000)}\n{passage}" for passage in passages),
    )
    assert bag(quality.assess_documents(docs_df), "char_bytes", "reason") == bag(
        [(1, None)] * 3
    )


def test_assessment_is_independent_of_corpus_size(spark):
    # Synthetic prose, both clean and deliberately padded with symbols, at a common and a rare length.
    clean_texts = [generate_prose(1, 600), generate_prose(2, 20_000)]
    symbol_heavy_texts = [text.replace(" ", "### ") for text in clean_texts]
    target_rows = list(enumerate(clean_texts + symbol_heavy_texts))
    for n_background in (0, 5, 1000):
        background_rows = [
            (-i, generate_prose(i, 400 + i)) for i in range(1, n_background + 1)
        ]
        assessed_df = quality.assess_documents(
            create_documents_df(spark, target_rows + background_rows)
        ).filter("doc_id >= 0")
        assert bag(assessed_df, "doc_id", "reason") == bag(
            enumerate([None, None, "repetitive", "repetitive"])
        )


def test_fitted_bands_depend_on_ratios_not_document_count(spark):
    def fit_synthetic_bands(n_docs: int) -> quality.CompressionBands:
        metric_exprs = [
            "id AS text_hash",
            "0.5 + id % 2 / 100 AS ratio",
            "2000 AS n_bytes",
            "1 AS char_bytes",
        ]
        return quality.fit_bands(
            spark.range(n_docs).selectExpr(
                *metric_exprs, "400 AS n_words", "0 AS n_repeat_words"
            )
        )

    assert (
        fit_synthetic_bands(4)
        == fit_synthetic_bands(4000)
        != quality.CompressionBands.for_prose()
    )


def test_explicit_bands_override_calibrated_bands(spark):
    # Synthetic prose, deliberately padded with symbols.
    docs_df = create_documents_df(
        spark, [(1, generate_prose(1, 600).replace(" ", "### "))]
    )
    assert bag(
        quality.assess_documents(docs_df, quality.CompressionBands.for_prose()), "kept"
    ) == bag([(True,)])


def test_fitted_bands_tighten_by_length_and_ignore_duplicates(spark):
    rows = [(i, generate_prose(i, 60 if i % 2 else 600)) for i in range(300)]
    bands, bands_with_duplicates = (
        quality.fit_bands(quality.compute_metrics(create_documents_df(spark, corpus)))
        for corpus in (rows, rows + rows[:1] * 500)
    )
    prose_bands = quality.CompressionBands.for_prose()
    tightened_lows = [
        fitted_low
        for fitted_low, prose_low in zip(bands.low, prose_bands.low)
        if fitted_low > prose_low + 0.05
    ]
    assert (
        bands == bands_with_duplicates
        and len(tightened_lows) >= 2
        and tightened_lows[0] > tightened_lows[-1]
    )
    assert all(np.greater_equal(bands.low, prose_bands.low)) and all(
        np.less_equal(bands.high, prose_bands.high)
    )


def test_rare_script_does_not_use_common_script_bands(spark):
    def generate_page(seed: int, alphabet: str) -> str:
        return (
            generate_prose(seed, 900, alphabet).encode()[:2600].decode(errors="ignore")
        )

    latin_rows = [(i, generate_page(i, "etaoinshrdlu")) for i in range(300)]
    cyrillic_rows = [(-i, generate_page(i, "етаоинсхрдлу")) for i in (1, 2, 3)]
    assessed_df = quality.assess_documents(
        create_documents_df(spark, latin_rows + cyrillic_rows)
    )
    assert bag(assessed_df.filter("doc_id < 0"), "char_bytes", "reason") == bag(
        [(2, None)] * 3
    )
    single_script_df = assessed_df.withColumn("char_bytes", lit(1))
    misclassified_df = quality.apply_quality_rules(
        single_script_df, quality.fit_bands(single_script_df)
    )
    assert bag(misclassified_df.filter("doc_id < 0"), "reason") == bag(
        [("repetitive",)] * 3
    )


def test_sample_matches_brute_force_and_keeps_documents_labelled_good(
    spark, sample_dir, sample_docs
):
    assessed_df = queries.quality_verdicts(spark, sample_dir)
    assert bag(assessed_df, *METRIC_COLUMNS) == bag(
        brute_force_metrics(doc["doc_id"], doc["text"]) for doc in sample_docs
    )
    good_doc_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if row["quality"]
    }
    assert (
        np.mean(
            [
                row["kept"]
                for row in collect_as_dicts(assessed_df.filter("NOT base_failed"))
                if row["doc_id"] in good_doc_ids
            ]
        )
        > 0.99
    )
