"""Document quality rules based on simple counts and length-dependent compression ratio thresholds.

Repetitive text compresses far better than prose, and encoded or random data far worse. Short
texts compress worse than long ones, and single-byte scripts worse than multi-byte scripts, so thresholds
depend on length and character width, but not on other documents. Fixed-size chunks are also checked, because
a text that is half repetitive and half random can have a normal overall ratio.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log2,
    percentile,
    size,
    when,
)

from yardbook.llm.documents import (
    doc_id,
    text_hash,
    sanitize_text,
    with_computed_columns,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

COMPRESSION_LEVEL = 3
CHUNK_BYTES = 1024
MAX_OUTLIER_CHUNK_FRACTION = 0.1

# Each band covers a step of 0.25 in log2(length) for one character width. Texts are always under 2 ** 31 bytes.
BANDS_PER_DOUBLING = 4
BANDS_PER_WIDTH = 31 * BANDS_PER_DOUBLING
MAX_CHAR_BYTES = 4

# (text length in bytes, min ratio, max ratio) for prose in any script.
_PROSE_RATIOS = (
    (1, 0.60, 12.0),
    (32, 0.55, 1.50),
    (128, 0.42, 1.15),
    (512, 0.32, 0.88),
    (1024, 0.27, 0.76),
    (4096, 0.20, 0.70),
    (65536, 0.13, 0.62),
)

# Same format, calibrated on clean text, with one table per character width (1 to 4 bytes).
_CALIBRATED_RATIOS = (
    (
        (1, 0.60, 12.0),
        (32, 0.55, 1.50),
        (128, 0.50, 1.15),
        (256, 0.50, 0.89),
        (512, 0.50, 0.79),
        (1024, 0.461, 0.70),
        (2048, 0.43, 0.62),
        (4096, 0.405, 0.57),
        (16384, 0.374, 0.52),
        (65536, 0.35, 0.49),
        (1048576, 0.30, 0.46),
    ),
    (
        (1, 0.60, 12.0),
        (32, 0.55, 1.50),
        (128, 0.46, 1.15),
        (512, 0.32, 0.91),
        (1024, 0.27, 0.76),
        (2048, 0.24, 0.62),
        (4096, 0.20, 0.55),
        (16384, 0.17, 0.46),
        (65536, 0.16, 0.40),
    ),
    (
        (1, 0.60, 12.0),
        (32, 0.55, 1.50),
        (128, 0.55, 1.33),
        (512, 0.32, 1.11),
        (1024, 0.27, 0.91),
        (2048, 0.24, 0.79),
        (4096, 0.20, 0.72),
        (16384, 0.17, 0.61),
        (65536, 0.15, 0.53),
    ),
    (
        (1, 0.60, 12.0),
        (32, 0.55, 1.50),
        (128, 0.52, 1.15),
        (512, 0.20, 0.91),
        (1024, 0.18, 0.76),
        (2048, 0.16, 0.62),
        (4096, 0.13, 0.55),
        (16384, 0.13, 0.46),
        (65536, 0.13, 0.40),
    ),
)

# Fitted thresholds lie this many interquartile ranges beyond the quartiles (Tukey's outer fences), but
# are no tighter than these multiples of the median.
_OUTLIER_FENCE_FACTOR = 3.0
_NEAREST_LOW, _NEAREST_HIGH = 0.88, 1.2

_WHITESPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "char_bytes int, n_bytes long, ratio double, chunk_ratios array<float>, chunk_char_bytes array<int>"
)


@dataclass(frozen=True)
class CompressionBands:
    """Minimum and maximum allowed compression ratio (compressed / uncompressed bytes) for each band."""

    low: tuple[float, ...]
    high: tuple[float, ...]

    @classmethod
    def for_prose(cls) -> CompressionBands:
        """Return permissive, corpus-independent thresholds."""
        return cls._between([_PROSE_RATIOS] * MAX_CHAR_BYTES)

    @classmethod
    def calibrated(cls) -> CompressionBands:
        """Return fixed thresholds calibrated on clean text for each length and character width."""
        return cls._between(_CALIBRATED_RATIOS)

    @classmethod
    def _between(
        cls, ratios_by_width: Sequence[Sequence[tuple[int, float, float]]]
    ) -> CompressionBands:
        band_log_sizes = np.arange(BANDS_PER_WIDTH) / BANDS_PER_DOUBLING
        low, high = [], []
        for ratios in ratios_by_width:
            sizes, min_ratios, max_ratios = np.array(ratios).T
            low += np.interp(band_log_sizes, np.log2(sizes), min_ratios).tolist()
            high += np.interp(band_log_sizes, np.log2(sizes), max_ratios).tolist()
        return cls(tuple(low), tuple(high))


def assess_documents(
    docs: DataFrame, bands: CompressionBands = CompressionBands.calibrated()
) -> DataFrame:
    """Compute metrics and apply the quality rules to each document independently, without a shuffle.

    Returns `doc_id` plus the columns from `compute_metrics` and `apply_quality_rules`, with one row per
    input row, including those with null or duplicate ids. Null and empty texts fail the minimum word
    count. Other columns are ignored, and empty input produces empty output.
    """
    return apply_quality_rules(
        compute_metrics(docs.select(doc_id(), "text")).drop("text"), bands
    )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Add `text_hash` and quality metrics for each full `text`, overwriting columns with the same names.

    All metrics are 0 for null or empty text.

    - `n_words`: number of words, split on ASCII whitespace.
    - `word_chars`: number of code points in those words.
    - `n_symbols`: number of characters from SYMBOLS.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by duplicate 5-grams, including the first occurrence.
    - `char_bytes`: rounded mean UTF-8 width of the word characters, used to distinguish scripts.
    - `n_bytes`: size of the text in UTF-8.
    - `ratio`: compressed size divided by `n_bytes`.
    - `chunk_ratios`: `ratio` of each full chunk. The last chunk is shifted back to align with the end of the text.
    - `chunk_char_bytes`: `char_bytes` of each chunk.
    """
    hashed_df = docs.withColumn("text_hash", text_hash())
    return with_computed_columns(
        hashed_df,
        _compute_text_metrics,
        _METRICS_SCHEMA,
        sanitize_text().cast("binary"),
    )


def fit_bands(metrics_df: DataFrame) -> CompressionBands:
    """Tighten the generic prose thresholds to fit the distinct texts that pass the base rules.

    Use this to calibrate for a new kind of text: fit once on a corpus covering its range of lengths, then
    reuse the result for every batch. Only each band's quartiles are used, and empty bands keep the generic thresholds.
    Ratios are rounded to three decimals, so only one small histogram per band leaves the executors.
    """
    ratios_df = metrics_df.filter(~_fails_base_rules()).select(
        "text_hash",
        _band_index(col("n_bytes"), col("char_bytes")).alias("band"),
        F.round("ratio", 3).alias("ratio"),
    )
    histograms = ratios_df.distinct().groupBy("band", "ratio").count()
    quartiles = percentile("ratio", [0.25, 0.5, 0.75], col("count"))
    prose_bands = CompressionBands.for_prose()
    low = list(prose_bands.low)
    high = list(prose_bands.high)
    for band, (q1, median, q3) in histograms.groupBy("band").agg(quartiles).collect():
        margin = _OUTLIER_FENCE_FACTOR * (q3 - q1)
        low[band] = max(low[band], min(q1 - margin, _NEAREST_LOW * median))
        high[band] = min(high[band], max(q3 + margin, _NEAREST_HIGH * median))
    return CompressionBands(tuple(low), tuple(high))


def apply_quality_rules(metrics_df: DataFrame, bands: CompressionBands) -> DataFrame:
    """Add `base_failed`, `kept` and `reason`, which names the first rule that a rejected text fails.

    The base rules require at least 10 words, with at most 20% of them in duplicate 5-grams. The full text
    and at least 90% of its chunks must also have ratios within the thresholds for their length (inclusive).
    Each chunk uses the band for its own character width, so passages in another script are not flagged as outliers.
    """
    min_ratios = lit(np.array(bands.low))
    max_ratios = lit(np.array(bands.high))

    def get_thresholds(n_bytes: Column, char_bytes: Column) -> tuple[Column, Column]:
        band = _band_index(n_bytes, char_bytes)
        return min_ratios[band], max_ratios[band]

    def is_outlier(ratio: Column, chunk_idx: Column) -> Column:
        return ~ratio.between(
            *get_thresholds(lit(CHUNK_BYTES), col("chunk_char_bytes")[chunk_idx])
        )

    low, high = get_thresholds(col("n_bytes"), col("char_bytes"))
    outlier_chunks = F.filter("chunk_ratios", is_outlier)
    reason = (
        when(col("n_words") < MIN_WORDS, "too_short")
        .when(_fails_base_rules(), "repeated_words")
        .when(col("ratio") < low, "repetitive")
        .when(col("ratio") > high, "incompressible")
        .when(
            size(outlier_chunks) > MAX_OUTLIER_CHUNK_FRACTION * size("chunk_ratios"),
            "odd_chunks",
        )
    )
    flagged_df = metrics_df.withColumns(
        {"base_failed": _fails_base_rules(), "reason": reason}
    )
    return flagged_df.withColumn("kept", col("reason").isNull())


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _band_index(n_bytes: Column, char_bytes: Column) -> Column:
    length_bucket = floor(log2(greatest(n_bytes, lit(1))) * BANDS_PER_DOUBLING).cast(
        "int"
    )
    return (greatest(char_bytes, lit(1)) - 1) * BANDS_PER_WIDTH + length_bucket


def _compute_text_metrics(texts: pa.Array) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, write_content_size=False
    ).compress
    for value in texts:
        text = value.as_py()
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        word_bytes = b"".join(words)
        word_chars = len(word_bytes.decode())
        last_chunk_start = len(text) - CHUNK_BYTES
        chunk_starts = (
            [*range(0, last_chunk_start, CHUNK_BYTES), last_chunk_start]
            if last_chunk_start >= 0
            else []
        )
        yield (
            len(words),
            word_chars,
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_repeat_words(words),
            round(len(word_bytes) / max(word_chars, 1)),
            len(text),
            len(compress(text)) / len(text) if text else 0.0,
            [
                len(compress(text[start : start + CHUNK_BYTES])) / CHUNK_BYTES
                for start in chunk_starts
            ],
            [
                _chunk_char_bytes(text[start : start + CHUNK_BYTES])
                for start in chunk_starts
            ],
        )


def _chunk_char_bytes(chunk: bytes) -> int:
    """Return the rounded mean character width, counting UTF-8 lead bytes because a chunk may split a character."""
    if chunk.isascii():
        return 1
    word_bytes = chunk.translate(None, _WHITESPACE)
    n_chars = len(word_bytes.translate(None, _CONTINUATION_BYTES))
    return min(round(len(word_bytes) / max(n_chars, 1)), MAX_CHAR_BYTES)


def _count_repeat_words(words: list[bytes]) -> int:
    """Count the words covered by duplicate n-grams. Candidates are found by hash, then compared exactly."""
    ngrams = zip(*(islice(words, n, None) for n in range(REPEAT_WINDOW)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    candidates = [
        b" ".join(words[start : start + REPEAT_WINDOW]) for start in starts.tolist()
    ]
    counts = Counter(candidates)
    duplicate_starts = starts[[counts[ngram] > 1 for ngram in candidates]]
    return int(
        np.minimum(np.diff(duplicate_starts, append=len(words)), REPEAT_WINDOW).sum()
    )
