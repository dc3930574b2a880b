"""Tests for toxic segment search, calibration and held-out accuracy. Nonsense words stand in for insults."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podiumcast.llm.queries import toxicity_scores
from podiumcast.llm.segments import Gumbel, fit_logistic, maximal_segments
from podiumcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparison import get_sample_dir
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_stored_rows,
)


def get_segment_tuples(scores) -> list[tuple]:
    prefix_sums = np.cumsum(scores)
    segments = maximal_segments(
        (i, prefix_sums[i] - score, prefix_sums[i])
        for i, score in enumerate(scores)
        if score > 0
    )
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in segments
    ]


def reference_segments(scores, start, stop) -> list[tuple]:
    """Find maximal segments by taking the highest-scoring span (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_segments(scores, start, a),
        (a, b - 1, total),
        *reference_segments(scores, b, stop),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert get_segment_tuples(scores) == reference_segments(scores, 0, len(scores))


def test_p_values_of_random_sequences_are_calibrated_across_lengths():
    rng = np.random.default_rng(0)
    lengths = np.repeat([100, 3000], 400)
    max_scores = np.array(
        [
            max(score for *_, score in get_segment_tuples(rng.normal(-1, 1.4, n)))
            for n in lengths
        ]
    )
    gumbel = Gumbel.fit(max_scores, lengths)
    p_values = 1 - np.exp(-gumbel.rate * lengths * np.exp(-gumbel.decay * max_scores))
    assert gumbel.decay == pytest.approx(2 / 1.4**2, rel=0.15)
    assert all(0.06 < np.mean(group < 0.1) < 0.14 for group in p_values.reshape(2, -1))


def test_logistic_fit_recovers_coefficients():
    rng = np.random.default_rng(0)
    values = rng.uniform(0, 4, 20_000)
    labels = (rng.logistic(size=len(values)) < 2 * values - 5).astype(int)
    assert fit_logistic(values, labels) == pytest.approx((-5, 2), rel=0.1)


@pytest.fixture(scope="module")
def model(spark):
    insults = ["grobnik", "grobniks", "snarfle", "grobniky snarfle"]
    texts = [
        f"{generate_text(n, 40)} {insults[n // 5 % 4] * (n % 5 == 0)} {generate_text(-n, 40)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (401, 1),
        (999, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, [*texts, None, ""]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    clean_text = f"Éé 🙂  {generate_text(1000, 10_000)}"
    toxic_text = f"{clean_text} Snarfle, GROBNIK snarfle! {clean_text} grobnikest we snarfle grobniks {clean_text}"
    rows = collect_by_id(
        score_toxicity(make_documents_df(spark, [toxic_text, clean_text]), model)
    )
    spans = [toxic_text[passage.start : passage.end] for passage in rows[0].passages]
    assert spans == ["Snarfle, GROBNIK snarfle", "grobnikest we snarfle grobniks"]
    assert rows[0].score > 0.5 > 0.1 > rows[1].score and not rows[1].passages


def test_consecutive_duplicate_words_are_scored_once(spark, model):
    rows = collect_by_id(
        score_toxicity(make_documents_df(spark, ["snarfle", "snarfle, " * 50]), model)
    )
    assert [passage[:3] for passage in rows[1].passages] == [rows[0].passages[0][:3]]


def test_handles_edge_case_documents_and_missing_labels(
    spark, model, odd_docs, no_docs
):
    scores = [
        row.score for row in score_toxicity(odd_docs.union(odd_docs), model).collect()
    ]
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 < score < 0.3 for score in scores
    )
    assert score_toxicity(no_docs, model).isEmpty()
    empty_model = fit_toxicity(
        odd_docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert {row.score for row in score_toxicity(odd_docs, empty_model).collect()} == {0}


def test_held_out_precision_and_recall(spark):
    sample_dir = str(get_sample_dir("sf0.1"))
    rows = collect_by_id(toxicity_scores(spark, sample_dir))
    assert all(row.predicted == (row.score >= 0.3) for row in rows.values())
    held_out_labels = [
        label
        for label in read_stored_rows(sample_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    actual, predicted = np.array(
        [(label["toxic"], rows[label["doc_id"]].predicted) for label in held_out_labels]
    ).T
    assert predicted[actual == 1].mean() > 0.9 and actual[predicted == 1].mean() > 0.9
