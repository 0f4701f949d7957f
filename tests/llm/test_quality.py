"""Tests for quality rules using reference statistics, hand-labelled lines and sample labels."""

import re
from collections import Counter

from pyspark.sql.functions import col

from claimloom.llm import queries
from claimloom.llm.quality import (
    QualityRules,
    assess_quality,
    first_failed_rule,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_id,
    documents,
    prose,
    collect_dicts,
    with_colliding_columns,
    split_words,
)
from tests.support import values

MENU = "Home | News | Sport | Weather | Contact us"


def expected_text_stats(text: str | None) -> dict:
    words = split_words(text)
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeat_starts = [
        n for n in range(len(words)) if trigram_counts[tuple(words[n : n + 3])] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_statistics_match_reference_implementation(spark, data_root):
    sample = values(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), "text"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a b c d",
        "l\n\nl\n \n \nl ",
        prose(1, 60_000),
        *sample,
    ]
    actual = collect_by_id(assess_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = expected_text_stats(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (expected["base_failed"] and actual[doc_id]["kept"])


def test_reports_first_failed_rule_for_each_line(spark):
    expected_rules = {
        "The ferry leaves at nine.": None,
        "She asked, “Is it late?”": None,
        "It rained. Write to someone@example.com": None,
        "Use a | b to pipe.": None,
        "今日は晴れです。": None,
        "  ": None,
        f"{prose(1, 40, 40)} Their privacy policy was the subject.": None,
        MENU: "navigation",
        "Shop > Garden > Tools": "navigation",
        "» Read more...": "navigation",
        "© 2024 Example Ltd. All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "best cheap watches buy now": "punctuation",
        "version 2.0 at example.com": "punctuation",
        "BUY!! NOW!! TODAY!!": "punctuation",
        "free$$$ money*** now.": "punctuation",
    }
    actual = documents(spark, list(expected_rules)).select(
        "text", first_failed_rule(col("text"))
    )
    assert dict(values(actual)) == expected_rules


def test_removes_failing_lines_and_rejects_documents_with_too_many(spark):
    clean_text = prose(1, 60)
    menus = "\n".join(" | ".join(prose(n, 12).split()) for n in range(2, 7))
    docs = documents(
        spark,
        [
            clean_text,
            f"{MENU}\n{clean_text}\nAll rights reserved.",
            f"{clean_text}\n{menus}",
        ],
    )
    actual = collect_by_id(assess_quality(docs))
    assert [(actual[n]["base_failed"], actual[n]["kept"]) for n in range(3)] == [
        (False, True),
        (False, True),
        (False, False),
    ]
    assert (actual[1]["n_navigation_lines"], actual[1]["n_boilerplate_lines"]) == (1, 1)
    assert sorted(values(filter_by_quality(docs), "doc_id", "text")) == [
        (0, clean_text),
        (1, clean_text),
    ]


def test_thresholds_are_inclusive(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    docs = documents(
        spark, [prose(1, 50), prose(1, 49), half_repeated, "good one.\nbad one x"]
    )
    assert values(assess_quality(docs).orderBy("doc_id"), "kept") == [
        True,
        False,
        True,
        False,
    ]
    lenient = assess_quality(docs, QualityRules(min_words=1, max_lost_share=0.5))
    assert (
        collect_by_id(lenient)[3]["lost_share"] == 0.5
        and collect_by_id(lenient)[3]["kept"]
    )


def test_handles_null_ids_duplicates_colliding_columns_and_empty_input(spark):
    rows = [(None, prose(1)), (7, prose(2)), (7, prose(2)), (8, None)]
    docs = with_colliding_columns(
        documents(spark, rows), "kept", "n_words", "clean_text"
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(values(filtered, "doc_id", "kept")) == {
        (None, "kept"): 1,
        (7, "kept"): 2,
    }
    assessed = collect_dicts(assess_quality(docs))
    assert_colliding_columns_preserved(assessed)
    assert [row["kept"] for row in assessed] == [True, True, True, False]
    assert assess_quality(documents(spark, [])).count() == 0


def test_query_agrees_with_quality_labels_without_python_udfs_or_shuffles(
    spark, data_root
):
    assessed = queries.document_quality(spark, f"{data_root}/sf0.01")
    plan = assessed._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)

    labelled = assessed.join(
        spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id"
    )
    outcomes = Counter(values(labelled.where(col("n_words") >= 50), "quality", "kept"))
    assert outcomes[1, True] >= 0.97 * (outcomes[1, True] + outcomes[1, False])
    assert outcomes[0, False] >= 0.8 * (outcomes[0, True] + outcomes[0, False])
