"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from podiumcast.llm.gram_blocks import (
    deduplicate_ngrams,
    compress_block,
    decompress_blocks,
)
from podiumcast.llm.katz import KatzModel, fit_katz, compute_good_turing_counts
from podiumcast.llm.katz_scoring import score_texts
from podiumcast.llm.queries import language_model_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_document_texts,
    split_words,
)


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.events(text)):
            for offset in range(order):
                self.followers[context[offset:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = [
            dict(enumerate(compute_good_turing_counts(histogram)))
            for histogram in counts_of_counts
        ]
        self.entry = cache(self.entry)

    def events(self, text):
        tokens = [" start"] * (self.order - 1) + split_words(text) + [" end"]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def entry(self, context):
        counts = self.followers[context]
        discounted = {
            word: self.discounts[len(context)].get(count, count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        backoff = (1 - sum(discounted.values()) / total) / (1 - lower_order_mass)
        return {word: count / total for word, count in discounted.items()}, backoff

    def probability(self, context, word):
        probabilities, backoff = self.entry(context)
        return probabilities.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text):
        ngrams = self.events(text)
        unigram_counts = self.followers[()]
        smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            pytest.approx(
                sum(
                    math.log10((unigram_counts[word] + 0.1) / smoothed_total)
                    for _, word in ngrams
                ),
                rel=1e-9,
            ),
            pytest.approx(
                sum(math.log10(self.probability(*ngram)) for ngram in ngrams), rel=1e-9
            ),
        )


def test_total_discount_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40}
    discounted = compute_good_turing_counts(counts_of_counts)
    assert discounted[1] == pytest.approx((0.6 - 0.24) / 0.76)
    assert sum(
        counts_of_counts[count] * (count - discounted[count]) for count in range(1, 6)
    ) == pytest.approx(counts_of_counts[1])
    assert (
        compute_good_turing_counts({})
        == compute_good_turing_counts({1: 5})
        == compute_good_turing_counts({1: 1, 2: 9})
        == [0, 1, 2, 3, 4, 5]
    )


def test_blocks_round_trip_and_wide_ngrams_deduplicate_without_collisions():
    ngrams = np.tile(np.random.default_rng(0).integers(-(2**63), 2**63, (8, 3000)), 2)
    assert (
        decompress_blocks(
            [compress_block(ngrams[:, :5]), compress_block(ngrams[:, 5:])], 8
        )
        == ngrams
    ).all()
    distinct, inverse_indices = deduplicate_ngrams(ngrams)
    assert (distinct == np.unique(ngrams, axis=1)).all() and (
        distinct[:, inverse_indices] == ngrams
    ).all()


@pytest.mark.parametrize("order, frequent_words", [(1, 0), (3, 20), (4, 1000)])
def test_scores_match_reference(spark, odd_docs, output_dir, order, frequent_words):
    train_texts = (
        [generate_text(seed, 60, 300) for seed in range(100)]
        + EDGE_CASE_TEXTS[:9]
        + ["always the same words"] * 50
    )
    fit_katz(make_documents_df(spark, train_texts), output_dir, order, frequent_words)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, 30, 400) for seed in range(95, 105)]
        + ["always the other words"]
    )
    docs_df = make_documents_df(spark, texts).join(
        odd_docs.drop("text"), "doc_id", "left"
    )
    rows = collect_by_id(score_texts(docs_df, KatzModel.load(spark, output_dir)))
    reference = ReferenceKatz(train_texts, order)
    assert [rows[i][1:] for i in range(len(texts))] == [
        reference.row(text) for text in texts
    ]

    vocabulary = [*reference.followers[()], "unknown"]
    for context, _ in reference.events("always the same we wi unknown we"):
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_handles_empty_input_and_duplicate_rows(spark, no_docs):
    model = fit_katz(no_docs)
    assert score_texts(no_docs, model).isEmpty()
    rows = score_texts(
        make_documents_df(spark, ["a b"] * 3, [None, 1, 1]), model
    ).collect()
    assert Counter(map(tuple, rows)) == {(None, 3, 0, 0, 0): 1, (1, 3, 0, 0, 0): 2}


def test_scores_sample_with_model_fit_on_training_split(spark, sample):
    texts = read_document_texts(sample)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )
    rows = collect_by_id(language_model_scores(spark, sample))
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == reference.row(
            texts[doc_id]
        )
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            reference.followers[()].total(),
        )
