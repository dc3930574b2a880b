"""Tests for text quality metrics, cascade rule ordering and document filtering."""

from collections import Counter

import numpy as np
import pytest

from podiumcast.llm.quality import (
    RULES,
    CascadeStep,
    TextMetrics,
    drop_low_quality,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from podiumcast.llm.queries import quality_verdicts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_stored_rows,
    read_document_texts,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(5, 120)
# Each text is crafted to fail the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(5, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + "\nagain" * 5,
    "repeated_word": CLEAN_TEXT.replace(" ", " buy "),
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 13),
    "odd_word_length": CLEAN_TEXT.replace(" ", "x" * 12 + " "),
    "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(CLEAN_TEXT.split())),
    "capitals": CLEAN_TEXT.upper(),
    "cut_off_lines": CLEAN_TEXT.replace(" ", "…\n", 3),
}


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.mark.parametrize("rule", RULES)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert RULES[rule](TextMetrics(LOW_QUALITY_TEXTS[rule].encode())) and not RULES[
        rule
    ](TextMetrics(CLEAN_TEXT.encode()))


def test_orders_rules_by_marginal_rejections_per_cost():
    # The second rule only rejects documents already rejected by the first.
    rejection_matrix = np.array([[1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]])
    steps = order_rules(
        "abcd",
        rejection_matrix,
        np.array([50, 10, 40]),
        np.array([10, 20, 90, 5]) * 100_000,
    )
    assert steps == [
        CascadeStep("a", 10, 0.5),
        CascadeStep("c", 90, 0.1),
        CascadeStep("d", 5, 0),
        CascadeStep("b", 20, 0.5),
    ]


def test_cascade_runs_cheap_rule_first_and_short_circuits(spark):
    rules = {
        "costly": lambda metrics: sum(range(300_000)) // metrics.n_words < 0,
        "cheap": lambda metrics: metrics.n_words < 2,
    }
    cascade = plan_cascade(make_documents_df(spark, ["a", "a b"] * 10), rules)
    assert [(step.rule, step.selectivity) for step in cascade] == [
        ("cheap", 0.5),
        ("costly", 0),
    ]
    assert cascade[0].microseconds < cascade[1].microseconds
    # The costly rule would divide by zero on the empty text.
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, ["", "a b"]), rules, cascade=cascade
    )
    assert sorted(map(tuple, verdicts_df.collect())) == [
        (0, "cheap", False),
        (1, None, True),
    ]


def test_handles_edge_case_documents(spark, odd_docs, no_docs):
    rows = collect_by_id(apply_quality_rules(odd_docs, measures=METRIC_COLUMNS))
    assert [rows[i][1:6] for i in range(len(EDGE_CASE_TEXTS))] == [
        reference_metrics(text) for text in EDGE_CASE_TEXTS
    ]
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, [CLEAN_TEXT, CLEAN_TEXT, "short"], [None, 1, 1]),
        allowMissingColumns=True,
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [9, None, 1]
    assert (
        apply_quality_rules(no_docs).isEmpty() and drop_low_quality(no_docs).isEmpty()
    )


def test_cascade_matches_full_rule_evaluation_and_labels(spark, larger_sample):
    rows = collect_by_id(quality_verdicts(spark, larger_sample))
    for doc_id, text in read_document_texts(larger_sample).items():
        metrics = reference_metrics(text)
        assert rows[doc_id][1:7] == (
            *metrics,
            metrics[0] < 50 or 2 * metrics[4] > metrics[0],
        )
        assert rows[doc_id].kept == (
            not any(rule(TextMetrics(text.encode())) for rule in RULES.values())
        )
    eval_labels = [
        label
        for label in read_stored_rows(larger_sample, "labels")
        if not rows[label["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [rows[label["doc_id"]].kept == label["quality"] for label in eval_labels]
        )
        > 0.99
    )
