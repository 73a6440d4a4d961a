"""Tests for document quality rules."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col

from landfall.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_reference(spark):
    rng = Random(0)
    texts = [
        " ".join(rng.choices(["a", "A", "#\n"], [9, 4, 1], k=length))
        for length in [*range(20), *[70] * 60]
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows(
        evaluate_quality(documents(spark, rows)).select(*columns),
        [(n, *reference_quality_counts(text)) for n, text in rows],
    )


def test_each_rule_rejects_violations_and_accepts_prose(spark):
    words = prose(0, 120).split()
    long_words = [word for word in words if len(word) > 4]
    text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:30]),
        "word_length": " ".join(
            word * 5 if word in long_words else word for word in words
        ),
        "symbols": " ".join(
            f"{word}##" if word in long_words else word for word in words
        ),
        "few_stop_words": " ".join(long_words),
        "doubled_words": " ".join(f"{word} {word}" for word in words),
        "duplicate_lines": " ".join(words) + "\nmenu" * 4,
        "bullet_lines": "- " + prose(0, 120).replace("\n", "\n- "),
        "ellipsis_lines": prose(0, 120).replace(".", "..."),
    }
    docs_df = documents(
        spark,
        enumerate([*text_by_rule.values(), " ".join(words[:20]), prose(5, 20_000)]),
    )
    expected = [
        *((n, [name], False) for n, name in enumerate(text_by_rule)),
        (9, [], True),
        (10, [], True),
    ]
    assert_rows(
        evaluate_quality(docs_df).select("doc_id", "broken_rules", "kept"), expected
    )
    assert_rows(drop_low_quality(docs_df).select("doc_id"), [(9,), (10,)])


def test_ratio_threshold_is_inclusive(spark):
    docs_df = documents(spark, enumerate(["# a b c", "# # b c", None]))
    filtered_df = drop_low_quality(
        docs_df, [QualityRule("symbols", "n_symbols", per="n_words", most=25)]
    )
    assert_rows(filtered_df.select("doc_id"), [(0,), (2,)])


def test_filter_preserves_columns_and_matches_evaluation(odd_docs, no_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_rows(
        filtered_df.select("doc_id", "row"),
        evaluate_quality(odd_docs).filter("kept").select("doc_id", "row").collect(),
    )
    assert evaluate_quality(no_docs).collect() == []


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark):
    docs_df = spark.range(3).select(col("id").cast("string").alias("text"))
    for result_df in (
        evaluate_quality(docs_df).filter("kept"),
        drop_low_quality(docs_df),
    ):
        plan = get_physical_plan(result_df)
        assert plan.count("split(") == 1
        assert not re.search("Python|Arrow|Exchange", plan)
