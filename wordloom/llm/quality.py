"""Quality filtering: remove non-prose lines, then drop documents that lose too much text.

Uses only row-level built-in Spark expressions, so no shuffle is needed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import let, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# Punctuation that ends a sentence or introduces a list in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_PUNCTUATION_PATTERN = "[.!?:…。！？؟।]"
_NOISE_CHAR_PATTERN = "[!?#*$%&<>=~^]"
_MENU_SEPARATOR_PATTERN = "[|»›·•]| > "

# Web page boilerplate. Licence notices are excluded so that a licence scan can still find them.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "sign in to continue",
    "skip to content",
    "subscribe to our newsletter",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # A line is noisy if its noise characters reach this count and exceed this share of its length.
    min_noise_marks: int = 4
    max_noise_percent: int = 12
    # A line with separators is a navigation menu if its entries average at most this many words.
    max_menu_entry_words: int = 3
    # Phrases only flag short lines, since a long line may be prose that discusses the phrase.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 160
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 30


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule a line violates, or null if it passes. Blank lines always pass."""
    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
    is_menu = let(
        n_separators,
        lambda n: (n > 0)
        & (
            F.regexp_count(line, F.lit(WORD_PATTERN)) - n
            <= rules.max_menu_entry_words * (n + 1)
        ),
    )
    phrases = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    is_boilerplate = (F.length(line) <= rules.max_boilerplate_chars) & line.rlike(
        rf"(?i)\b(?:{phrases})\b"
    )
    is_noisy = let(
        F.regexp_count(line, F.lit(_NOISE_CHAR_PATTERN)).cast("long"),
        lambda n: (n >= rules.min_noise_marks)
        & (100 * n > rules.max_noise_percent * F.length(line).cast("long")),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_PUNCTUATION_PATTERN) | is_noisy, "punctuation")
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics for the original text, and the filter result.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``clean_text`` and ``n_removed_lines``: the text without the lines flagged by
      ``first_line_violation``, and the number of those lines.
    - ``base_failed``: whether there are too few words or too many repeated words.
    - ``kept``, and the ``reason`` if not: ``too_short``, ``repetitive`` or ``lost_too_much``.

    Each line is treated as a paragraph. Hard-wrapped text has many lines without sentence
    punctuation and is usually rejected, so unwrap it first.

    Null or empty text has no words and is rejected as too short. Texts are read in full. Rows are
    processed independently, so duplicate rows get identical results. Other columns pass through,
    including nulls, unless they have one of the names above, in which case they are overwritten.
    """
    text = text_or_empty()
    word_metrics = let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_metrics
    )
    line_metrics = let(F.split(text, "\n"), lambda lines: _line_metrics(lines, rules))
    metrics = F.struct(word_metrics.alias("words"), line_metrics.alias("lines"))
    return with_struct_fields(
        docs,
        let(
            metrics, lambda m: _quality_assessment(text, m["words"], m["lines"], rules)
        ),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the input columns and cleaned text."""
    assessed = assess_quality(docs.select(F.struct("*").alias("row"), "text"), rules)
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return assessed.where("kept").select(cleaned_row.alias("row")).select("row.*")


def _quality_assessment(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    is_too_short = words["count"] < rules.min_words
    is_repetitive = 100 * words["repeated"] > rules.max_repeat_percent * words["count"]
    n_bytes = F.octet_length(text).cast("long")
    exceeds_max_loss = (
        100 * (n_bytes - F.octet_length(lines["clean"]))
        > rules.max_lost_percent * n_bytes
    )
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(exceeds_max_loss, "lost_too_much")
    )
    return F.struct(
        words["count"].alias("n_words"),
        words["chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        lines["duplicates"].alias("n_dup_lines"),
        words["repeated"].alias("n_repeat_words"),
        lines["clean"].alias("clean_text"),
        lines["removed"].alias("n_removed_lines"),
        (is_too_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    n_duplicates = let(
        F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
        lambda nonblank_lines: F.size(nonblank_lines)
        - F.size(F.array_distinct(nonblank_lines)),
    )
    return let(
        F.filter(lines, lambda line: first_line_violation(line, rules).isNull()),
        lambda valid_lines: F.struct(
            n_duplicates.cast("long").alias("duplicates"),
            (F.size(lines) - F.size(valid_lines)).cast("long").alias("removed"),
            F.array_join(valid_lines, "\n").alias("clean"),
        ),
    )


def _word_metrics(words: Column) -> Column:
    ngram_last_words = F.slice(words, REPEAT_NGRAM_SIZE, F.size(words))
    ngram_hashes = F.transform(
        ngram_last_words,
        lambda last, i: F.xxhash64(
            *(words[i + k] for k in range(REPEAT_NGRAM_SIZE - 1)), last
        ),
    )
    return F.struct(
        F.size(words).cast("long").alias("count"),
        F.length(F.array_join(words, "")).cast("long").alias("chars"),
        let(ngram_hashes, _count_repeated_ngram_words).cast("long").alias("repeated"),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, using a sort to find them in ``O(n log n)``."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        gaps = F.transform(positions, lambda pos, i: F.get(positions, i + 1) - pos)
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_NGRAM_SIZE)),
        )

    indexed_ngrams = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    duplicate_positions = let(F.sort_array(indexed_ngrams), find_duplicate_positions)
    return F.when(all_distinct, 0).otherwise(
        let(duplicate_positions, count_covered_words)
    )
