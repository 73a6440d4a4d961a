"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import math

import pytest
from pyspark.sql.functions import col

from landfall.llm import toxicity_training
from landfall.llm.toxicity import Lexicon, TermMatcher, drop_toxic, score_toxicity
from landfall.llm.toxicity_training import learn_lexicon
from tests.comparing import assert_rows
from tests.llm.corpus import LABEL_SCHEMA, EDGE_CASE_ROWS, documents, insulting, prose


@pytest.mark.parametrize(
    "spelling",
    [
        "IDIOT",
        "(idiot!)",
        "1d10t",
        "id!ot",
        "іdіοt",
        "ΙDΙΟТ",
        "ｉｄｉｏｔ",
        "id\u200bi\u00adot",
        "𝐢𝐝𝐢𝐨𝐭",
    ],
)
def test_normalizes_obfuscated_spellings(spelling):
    assert TermMatcher(["idiot"], []).strengths(f"what an {spelling} here") == {
        0: math.sqrt(1 / 104)
    }


def test_digit_one_matches_i_or_l_without_double_counting():
    strengths = TermMatcher(["loser", "idiot", "pig"], []).strengths(
        "10ser 1diot idiot pi9 101"
    )
    assert strengths == {
        0: math.sqrt(1 / 105),
        1: math.sqrt(2 / 105),
        2: math.sqrt(1 / 105),
    }


def test_matches_only_whole_words_stems_and_phrases_outside_exceptions():
    matcher = TermMatcher(["ass", "moron*", "trash", "shut up", "дурак"], ["trash can"])
    assert (
        matcher.strengths(
            "a classic oxymoron: 455 assets in the Trash-can, shut upstairs"
        )
        == {}
    )
    assert matcher.strengths(
        "@$$ moronic, TRASH can trash. Shut\n up ДУРАК"
    ).keys() == {0, 1, 2, 3, 4}
    assert TermMatcher([], []).strengths("anything") == {}


def test_same_matches_score_lower_in_longer_documents(spark):
    docs_df = documents(
        spark, [(n, f"dimwit nitwit {prose(0, n)}") for n in (10, 300, 30_000)]
    )
    scores_df = score_toxicity(docs_df, Lexicon({"dimwit": 50, "nitwit": 50}, -3))
    short_score, medium_score, long_score = (
        row.score for row in scores_df.orderBy("doc_id").collect()
    )
    assert 1 > short_score > medium_score > 0.5 > long_score > 0


def test_edge_case_documents_are_not_flagged(odd_docs, no_docs):
    lexicon = Lexicon({"dimwit": 50}, -3)
    expected = [(doc_id, 1 / (1 + math.exp(3))) for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows(score_toxicity(odd_docs, lexicon).select("doc_id", "score"), expected)
    assert_rows(drop_toxic(odd_docs, lexicon), odd_docs.collect())
    assert score_toxicity(no_docs, lexicon).collect() == []


def test_lexicon_classifies_held_out_documents_despite_duplicates_and_label_noise(
    spark,
):
    rows = [
        (n, (insulting if n % 5 == 0 else prose)(n, 20 + n % 400)) for n in range(900)
    ]
    duplicates = [(1000 + n, insulting(7, 300)) for n in range(100)]
    labels = [(n, int((n % 5 == 0) != (n % 97 == 0))) for n in range(600)] + [
        (n, 1) for n, _ in duplicates
    ]
    labels_df = spark.createDataFrame(
        [*labels, *labels[:9], (None, 1), (700, None), (5000, 1)], LABEL_SCHEMA
    )
    lexicon = learn_lexicon(
        documents(spark, [*rows, *duplicates, *rows[:9], (None, None)]),
        labels_df,
        max_examples=650,
    )
    filtered_df = drop_toxic(documents(spark, rows[600:]), lexicon)
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(600, 900) if n % 5])


def test_training_deduplicates_examples(spark):
    rows = [(n, (insulting if n % 5 == 0 else prose)(n, 60)) for n in range(200)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _ in rows], LABEL_SCHEMA
    )
    baseline, with_duplicates = (
        learn_lexicon(documents(spark, rows + rows[:1] * repeats), labels_df)
        for repeats in (0, 100)
    )
    assert baseline.weights and with_duplicates == baseline


def test_exceeding_max_hits_drops_no_terms_or_examples(spark, monkeypatch):
    # Above max_hits, each training step runs a Spark job. A few steps are enough to check that both fits agree.
    monkeypatch.setattr(toxicity_training, "_STEPS", 25)
    insults = ["dimwit"] * 30 + ["numbskull"] * 6 + [""] * 160
    docs_df = documents(
        spark, [(n, f"{prose(n, 40)} {insult}") for n, insult in enumerate(insults)]
    )
    labels_df = spark.createDataFrame(
        [(n, int(bool(insult))) for n, insult in enumerate(insults)], LABEL_SCHEMA
    )
    distributed = learn_lexicon(docs_df, labels_df, max_hits=30)
    local = learn_lexicon(docs_df, labels_df)
    assert {"dimwit", "numbskull"} <= set(distributed.weights)
    assert distributed.weights == pytest.approx(
        local.weights
    ) and distributed.bias == pytest.approx(local.bias)


def test_learns_stems_only_from_multiple_distinct_words(spark):
    suffixes = prose(0, 2000).lower().split()
    toxic = [
        f"{prose(n, 40)} "
        + ("trash trash" if n % 2 else f"zork{suffixes[n]} zork{suffixes[-n]}")
        for n in range(60)
    ]
    lexicon = _train_lexicon(spark, toxic, clean=[prose(n, 40) for n in range(60, 400)])
    unseen_rows = [
        (1, "Trams and trains transport trade"),
        (2, "what trash"),
        (3, "zorkish zorkers"),
    ]
    assert_rows(
        drop_toxic(documents(spark, unseen_rows), lexicon).select("doc_id"), [(1,)]
    )


def test_learns_toxic_term_that_also_appears_in_long_clean_documents(spark):
    toxic, clean = (
        [f"{prose(n + size, size)} dimwit" for n in range(count)]
        for size, count in ((30, 31), (900, 201))
    )
    lexicon = _train_lexicon(spark, toxic[1:], clean[1:])
    assert_rows(
        drop_toxic(documents(spark, [(1, toxic[0]), (2, clean[0])]), lexicon).select(
            "doc_id"
        ),
        [(2,)],
    )


def test_flags_nothing_without_examples_of_both_classes(spark, odd_docs):
    for labels in ([], [(1, 0), (2, 0)], [(-3, 1), (-2, 0), (-1, 0)]):
        lexicon = learn_lexicon(odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        assert not lexicon.weights
        assert score_toxicity(odd_docs, lexicon).filter(col("score") >= 0.5).isEmpty()


def _train_lexicon(spark, toxic: list[str], clean: list[str]) -> Lexicon:
    labels_df = spark.createDataFrame(
        list(enumerate([1] * len(toxic) + [0] * len(clean))), LABEL_SCHEMA
    )
    return learn_lexicon(documents(spark, enumerate(toxic + clean)), labels_df)
