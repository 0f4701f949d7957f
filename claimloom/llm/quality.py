"""Line-level quality filtering using only built-in DataFrame functions, with no shuffle.

Each line is checked independently against punctuation, navigation and boilerplate rules. Failing
lines are removed, and a document is rejected if too much of its text is removed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from claimloom.llm.columns import (
    WORD,
    bind,
    pack_rows,
    text_or_empty,
    unpack_rows,
    expand_struct,
    words,
)

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "[#*$%&|<>]"

# Sentence-ending punctuation, excluding dots inside numbers or addresses.
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""

# Two or more consecutive exclamation marks, question marks or symbols.
PUNCTUATION_RUN = r"[!?#*$%&<>=~^]{2,}"

# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"[|•·›]| [>»/] "

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_separators_per_word: float = 0.2
    max_punctuation_runs_per_word: float = 0.25
    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    max_notice_words: int = 30


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once."""
    n_trigrams = greatest(size(tokens) - 2, lit(0))
    shifted = [F.slice(tokens, start, n_trigrams) for start in (1, 2, 3)]
    # Zip each trigram with its start position, then sort so that duplicates are adjacent.
    sorted_trigrams = sort_array(arrays_zip(*shifted, sequence(lit(1), n_trigrams)))

    def count_covered_words(trigrams: Column) -> Column:
        def matches_previous(i: Column) -> Column:
            matches = [trigrams[i][field] == trigrams[i - 1][field] for field in "210"]
            return matches[0] & matches[1] & matches[2]

        def get_word_positions(i: Column) -> Column:
            return array(
                *(trigrams[k]["3"] + offset for k in (i - 1, i) for offset in range(3))
            )

        duplicate_indices = F.filter(
            sequence(lit(1), size(trigrams) - 1), matches_previous
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(n_trigrams > 1, bind(sorted_trigrams, count_covered_words)).otherwise(0)


def _base_statistics(text: Column, tokens: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": bind(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_trigram_words(tokens),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of :data:`LINE_RULES` that a line fails, or null if it passes or is blank."""

    def apply_rules(n_words: Column) -> Column:
        def exceeds_rate(pattern: str, max_per_word: float) -> Column:
            return regexp_count(line, lit(pattern)) > greatest(
                n_words * max_per_word, lit(1)
            )

        is_nav_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
        has_boilerplate = line.rlike(rf"(?i){'|'.join(BOILERPLATE_PHRASES)}")
        is_noisy = exceeds_rate(PUNCTUATION_RUN, rules.max_punctuation_runs_per_word)
        return (
            when(n_words == 0, None)
            .when(
                is_nav_label
                | exceeds_rate(MENU_SEPARATOR, rules.max_separators_per_word),
                "navigation",
            )
            .when((n_words <= rules.max_notice_words) & has_boilerplate, "boilerplate")
            .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
        )

    return bind(regexp_count(line, lit(WORD)), apply_rules)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return struct(line.alias("line"), first_failed_rule(line, rules).alias("rule"))

    def build_result(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return size(F.filter(lines, lambda x: x["rule"] == rule)).cast("long")

        valid_lines = F.filter(lines, lambda x: x["rule"].isNull())["line"]
        failed_lines = F.filter(lines, lambda x: x["rule"].isNotNull())["line"]
        removed_chars, total_chars = (
            length(array_join(arr, "")) for arr in (failed_lines, lines["line"])
        )
        return struct(
            *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
            coalesce(try_divide(removed_chars, total_chars), lit(0.0)).alias(
                "lost_share"
            ),
            array_join(valid_lines, "\n").alias("clean_text"),
        )

    return bind(transform(split(text, "\n"), classify_line), build_result)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``text`` statistics, ``clean_text`` and a ``kept`` flag to each row.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe
      the original text. ``base_failed`` flags text that is too short or too repetitive.
    - ``n_<rule>_lines`` count the removed lines; ``lost_share`` is their fraction of characters.
    - A document is ``kept`` unless ``base_failed`` is true or ``lost_share`` exceeds its threshold.
      Values exactly at a threshold pass.

    Null text is treated as empty, and empty text has no words and is rejected. Texts are never
    truncated. Rows are evaluated independently, so duplicates get identical results and empty
    input produces empty output. Other columns pass through, including nulls, unless an added
    column has the same name.
    """
    text = col("source_text")
    df = pack_rows(docs, text_or_empty("text").alias("source_text"))
    df = expand_struct(
        df, bind(words(text), lambda tokens: _base_statistics(text, tokens))
    )
    df = expand_struct(df, _clean_lines(text, rules))

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    df = df.drop("source_text").withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )
    return unpack_rows(df, df.drop("row").columns)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass :func:`assess_quality`, with the input columns and cleaned ``text``."""
    valid_docs = assess_quality(pack_rows(docs, "text"), rules).filter("kept")
    return unpack_rows(valid_docs.withColumn("text", col("clean_text")), ["text"])
