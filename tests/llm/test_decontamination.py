"""Tests for spaced-seed decontamination against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import regex

from podiumcast.llm.decontamination import (
    SeedSettings,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from podiumcast.llm.queries import benchmark_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    uses_python_udf,
    read_stored_rows,
    read_document_texts,
)

ITEM_TOKENS = [f"item{i}" for i in range(13)]


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def token_windows(text: str) -> np.ndarray:
    tokens = np.array(
        [hash(token) for token in regex.findall(r"[\p{L}\p{N}\p{M}]+", text.lower())]
    )
    return (
        np.lib.stride_tricks.sliding_window_view(tokens, 13)
        if len(tokens) >= 13
        else np.empty((0, 13))
    )


def has_overlap(text_windows: np.ndarray, item_windows: np.ndarray) -> bool:
    return bool(((text_windows[:, None] != item_windows).sum(axis=2) <= 2).any())


def test_matches_with_at_most_two_substitutions(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if i in positions else word for i, word in enumerate(ITEM_TOKENS)
        )
        for positions in substitutions
    ]
    flags = collect_by_id(
        flag_contaminated(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, [" ".join(ITEM_TOKENS)]),
        )
    )
    assert [flags[i].contaminated for i in range(len(texts))] == [
        len(positions) <= 2 for positions in substitutions
    ]


@pytest.mark.parametrize("large", [False, True])
def test_overlaps_match_brute_force_on_two_word_vocabulary(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    texts, items = (
        [" ".join(rng.choices("ab", k=rng.randint(13, 20))) for _ in range(n)]
        for n in (150, 3)
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    expected = {
        i
        for i, text in enumerate(texts)
        if any(has_overlap(token_windows(text), token_windows(item)) for item in items)
    }
    assert 20 < len(expected) < 130 and set(collect_by_id(overlaps_df)) == expected
    assert not uses_python_udf(overlaps_df)


def test_ignores_case_and_punctuation_and_requires_exact_match_for_short_items(spark):
    short_item = "nine short words that must all be there unchanged"
    benchmark_df = make_benchmark_df(
        spark,
        [
            " ".join(ITEM_TOKENS),
            " ".join(ITEM_TOKENS),
            short_item,
            "too short",
            "",
            None,
        ],
    )
    texts = [
        f"{generate_text(0, 30_000)}\n{', '.join(ITEM_TOKENS).upper()}!",
        f"so {short_item}",
        short_item.replace("nine", "ten"),
        "too short",
    ]
    overlaps_df = find_overlaps(make_documents_df(spark, texts), benchmark_df).select(
        "doc_id", "item_id", "first_token"
    )
    assert sorted(map(tuple, overlaps_df.collect())) == [(0, 0, 30_000), (1, 2, 1)]


def test_keeps_edge_case_documents_and_checks_rows_with_null_ids(
    spark, odd_docs, no_docs
):
    benchmark_df = make_benchmark_df(spark, [" ".join(ITEM_TOKENS)])
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, [" ".join(ITEM_TOKENS)] * 3, [None, 99, 99]),
        allowMissingColumns=True,
    )
    assert (
        sorted(drop_contaminated(docs_df, benchmark_df).collect()) == odd_docs.collect()
    )
    assert flag_contaminated(docs_df, benchmark_df).filter("contaminated").count() == 3
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).count()
        == len(EDGE_CASE_TEXTS) + 3
    )
    assert flag_contaminated(no_docs, benchmark_df).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SeedSettings(masks=("11111111",))


def test_sample_flags_match_brute_force(spark, sample):
    item_windows = np.concatenate(
        [token_windows(row["text"]) for row in read_stored_rows(sample, "benchmark")]
    )
    expected = {
        doc_id: has_overlap(token_windows(text), item_windows)
        for doc_id, text in read_document_texts(sample).items()
    }
    flags_df = benchmark_contamination(spark, sample).select("doc_id", "contaminated")
    assert dict(flags_df.collect()) == expected
    assert any(expected.values())
