"""Toxic passage detection using maximal-scoring segments over token log-odds.

Tokens are lowercased runs of letters and digits. A token's score is its log-odds in toxic versus
clean examples, minus a constant, so that ordinary text has negative drift and a toxic passage is
detectable at any document length. Consecutive repeats of a word are scored once; otherwise repeating
a weakly toxic word would be significant. Segment scores are converted to p-values with an extreme-value
distribution fitted on clean examples, and a document's p-values are combined into its probability.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import stage_as_parquet
from podiumcast.llm.segments import Gumbel, fit_logistic, maximal_segments
from podiumcast.llm.simhash import shingle_hashes
from podiumcast.llm.text import (
    MEGABYTE,
    Words,
    as_utf8,
    select_id_and_text,
    map_chunks,
    lengths_to_offsets,
)

_PASSAGES_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)
_UNLABELLED = -1


@dataclass(frozen=True)
class Settings:
    """Hyperparameters of the toxicity model.

    A word's Dirichlet prior has the weight of ``prior_strength`` examples. It is centred on the
    estimate for the word's longest stem, which backs off to successively shorter stems and finally
    to the corpus base rate. An unseen inflection therefore inherits its stem's estimate.

    Training uses at most ``max_examples`` labelled rows, sampled by hash. To bound the model size,
    only the ``max_features`` words and stems with the highest document frequency are kept.
    """

    prior_strength: float = 5.0
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 8)
    drift: float = 1.0
    significance: float = 0.01
    max_examples: int = 200_000
    max_features: int = 400_000


class Lexicon(NamedTuple):
    """Words and stems with their document frequencies in all examples (``found``) and in ``toxic`` ones."""

    features: pa.StringArray
    found: np.ndarray
    toxic: np.ndarray
    settings: Settings

    def scores(self, words: pa.StringArray, held_out_labels: np.ndarray) -> np.ndarray:
        """Return a row of word scores for each of ``held_out_labels``, leaving out one example of that label."""
        strength = self.settings.prior_strength
        held_out = held_out_labels[:, None]
        base_rate = (self.toxic.sum() + 1) / (self.found.sum() + 2)
        rate = np.full((len(held_out), len(words)), base_rate)
        parent_freq = -1
        # Out-of-vocabulary features get index -1, which selects the appended zero.
        padded_doc_freq = np.append(self.found, 0)
        padded_toxic_freq = np.append(self.toxic, 0)
        levels = _extract_features(words, self.settings)
        indices = (
            pc.index_in(pa.concat_arrays(levels), self.features)
            .fill_null(-1)
            .to_numpy()
        )
        for level_indices in indices.reshape(len(levels), -1):
            doc_freq = np.maximum(
                padded_doc_freq[level_indices] - (held_out != _UNLABELLED), 0
            )
            toxic_freq = np.maximum(
                padded_toxic_freq[level_indices] - (held_out == 1), 0
            )
            # A longer stem that occurs in the same examples as the shorter one adds no evidence.
            rate = np.where(
                doc_freq == parent_freq,
                rate,
                (toxic_freq + strength * rate) / (doc_freq + strength),
            )
            parent_freq = doc_freq
        rate = rate.clip(1e-6, 1 - 1e-6)
        return (
            np.log(rate / (1 - rate) * (1 - base_rate) / base_rate)
            - self.settings.drift
        )


class ToxicityModel(NamedTuple):
    lexicon: Broadcast
    chance: Gumbel
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Conflicting labels resolve to 1. Exact and near duplicates count as one example. Calibration uses
    leave-one-out scores. Without labels, the model scores every text as 0.
    """
    examples = _build_examples(docs, labels, settings)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        _build_lexicon(examples, settings)
    )
    scanned = stage_as_parquet(_scan(examples, lexicon))

    max_score = F.coalesce(F.array_max("segments.score"), F.lit(0.0))
    negatives = (
        scanned.filter("label = 0")
        .select(max_score.alias("best"), "n_tokens")
        .toArrow()
    )
    null_model = Gumbel.fit(
        negatives["best"].to_numpy(), negatives["n_tokens"].to_numpy()
    )
    scored = (
        _with_evidence(scanned, null_model, settings.significance)
        .select("evidence", "label")
        .toArrow()
    )
    if not len(scored):
        return ToxicityModel(lexicon, null_model, -np.inf, 0.0)
    scored = scored.sort_by([("evidence", "ascending"), ("label", "ascending")])
    intercept, slope = fit_logistic(
        scored["evidence"].to_numpy(), scored["label"].to_numpy()
    )
    return ToxicityModel(lexicon, null_model, intercept, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and significant ``passages``.

    A passage has zero-based ``start`` and ``end`` code point offsets, a ``score`` and a ``p_value``.
    Scores depend only on the text. A null or empty text scores the same as any text with no segments.
    Long texts are not truncated, rows with duplicate or null ids are scored independently, and empty
    input gives empty output.
    """
    scanned = _scan(
        select_id_and_text(docs, F.lit(_UNLABELLED).alias("label")), model.lexicon
    )
    scored = _with_evidence(
        scanned, model.chance, model.lexicon.value.settings.significance
    )
    score = 1 / (1 + F.exp(-(model.intercept + model.slope * F.col("evidence"))))
    return scored.select("doc_id", score.alias("score"), "passages")


def _tokenize(texts: pa.StringArray) -> Words:
    """Split on each separator and lowercase, keeping empty tokens so that text offsets can be recovered."""
    words = Words.of_lists(pc.split_pattern_regex(texts, r"[^\pL\pN\pM]"))
    return words._replace(distinct=pc.utf8_lower(words.distinct).cast(pa.string()))


def _extract_features(
    words: pa.StringArray, settings: Settings
) -> list[pa.StringArray]:
    """Return each word's stems, shortest first, then the full word. A space is the end-of-word marker."""
    terminated = pc.binary_join_element_wise(words, "", " ")
    return [
        *(
            pc.utf8_slice_codeunits(terminated, 0, length)
            for length in settings.stem_lengths
        ),
        terminated,
    ]


def _build_examples(
    docs: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Sample labelled texts and deduplicate them by label and MinHash, which near duplicates tend to share."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("label"))
    # Prefilter by hash bucket so that the exact limit need not collect the top rows of every partition.
    bucket = F.pmod(F.xxhash64("doc_id"), max(valid_labels.count(), 1))
    sampled = (
        valid_labels.filter(bucket < 2 * settings.max_examples)
        .orderBy(bucket, "doc_id")
        .limit(settings.max_examples)
    )

    def compute_minhashes(chunk: pa.RecordBatch) -> dict:
        minhashes = np.array(
            [
                shingle_hashes(text).min(initial=2**64 - 1)
                for text in as_utf8(chunk["text"])
            ]
        )
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "family": minhashes.view(np.int64),
        }

    # Both broadcast tables have at most ``max_examples`` rows.
    labelled = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    signatures = map_chunks(
        labelled, compute_minhashes, "doc_id long, label int, family long"
    )
    deduped = stage_as_parquet(
        signatures.groupBy("family", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("family")
    )
    return select_id_and_text(docs).join(F.broadcast(deduped.distinct()), "doc_id")


def _build_lexicon(examples: DataFrame, settings: Settings) -> Lexicon:
    def count_features(chunk: pa.RecordBatch) -> dict:
        vocab, codes, offsets = _tokenize(chunk["text"])
        levels = _extract_features(vocab, settings)
        features = pa.concat_arrays(levels).dictionary_encode()
        n_features = len(features.dictionary)
        example_ids = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        example_ids, word_ids = np.divmod(
            _distinct(example_ids * len(vocab) + codes), len(vocab)
        )
        word_features = features.indices.to_numpy().reshape(len(levels), -1)[
            :, word_ids
        ]
        example_ids, feature_ids = np.divmod(
            _distinct((example_ids * n_features + word_features).ravel()), n_features
        )
        toxic_feature_ids = feature_ids[chunk["label"].to_numpy()[example_ids] == 1]
        return {
            "feature": features.dictionary,
            "found": np.bincount(feature_ids, minlength=n_features),
            "toxic": np.bincount(toxic_feature_ids, minlength=n_features),
        }

    counts = map_chunks(
        examples, count_features, "feature string, found long, toxic long"
    ).filter("feature != ' '")
    counts = counts.groupBy("feature").agg(
        F.sum("found").alias("found"), F.sum("toxic").alias("toxic")
    )
    top_features = (
        counts.filter("found > 1")
        .orderBy(F.desc("found"), "feature")
        .limit(settings.max_features)
        .toArrow()
    )
    features = top_features["feature"].combine_chunks().cast(pa.string())
    return Lexicon(
        features,
        top_features["found"].to_numpy(),
        top_features["toxic"].to_numpy(),
        settings,
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _scan(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Return each text's maximal-scoring ``segments`` with its ``doc_id``, ``label`` and ``n_tokens``."""

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        vocab, codes, offsets = _tokenize(chunk["text"])
        lengths = pc.utf8_length(vocab).to_numpy()
        held_out_labels, label_indices = np.unique(
            chunk["label"].to_numpy(), return_inverse=True
        )
        scores = lexicon.value.scores(vocab, held_out_labels)
        segments = []
        for label_idx, (start, stop) in zip(label_indices, pairwise(offsets)):
            word_ids = codes[start:stop]
            segments.append(
                _find_segments(
                    scores[label_idx][word_ids]
                    * _non_repeated_word_mask(word_ids, lengths),
                    lengths[word_ids],
                )
            )
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "n_tokens": np.diff(lengths_to_offsets(lengths[codes] > 0)[offsets]),
            "segments": pa.array(segments, _PASSAGES_TYPE),
        }

    segments_ddl = "segments array<struct<start: long, end: long, score: double>>"
    return map_chunks(
        texts,
        scan_chunk,
        f"doc_id long, label int, n_tokens long, {segments_ddl}",
        8 * MEGABYTE,
    )


def _non_repeated_word_mask(
    word_ids: np.ndarray, vocab_lengths: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for empty tokens and for words that repeat the previous word."""
    mask = np.zeros(len(word_ids), bool)
    non_empty = np.flatnonzero(vocab_lengths[word_ids])
    mask[non_empty] = np.diff(word_ids[non_empty], prepend=-1) != 0
    return mask


def _find_segments(
    scores: np.ndarray, token_lengths: np.ndarray
) -> list[tuple[int, int, float]]:
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    cumsum = scores.cumsum()[positive_idx]
    offsets = lengths_to_offsets(token_lengths + 1)
    segments = maximal_segments(
        zip(
            positive_idx.tolist(),
            (cumsum - scores[positive_idx]).tolist(),
            cumsum.tolist(),
        )
    )
    return [
        (offsets[first], offsets[last + 1] - 1, high - low)
        for first, last, low, high in segments
    ]


def _with_evidence(
    scanned: DataFrame, null_model: Gumbel, significance: float
) -> DataFrame:
    """Add significant ``passages``, and ``evidence`` from their total surprisal (the top segment's if none)."""

    def with_p_value(segment: Column) -> Column:
        e_value = (
            null_model.rate
            * F.col("n_tokens")
            * F.exp(-null_model.decay * segment["score"])
        )
        return segment.withField(
            "p_value", F.greatest(-F.expm1(-e_value), F.lit(1e-300))
        )

    scored = scanned.withColumn("segments", F.transform("segments", with_p_value))
    scored = scored.withColumn(
        "passages",
        F.filter("segments", lambda segment: segment["p_value"] <= significance),
    )
    total_surprisal = F.aggregate(
        "passages.p_value", F.lit(0.0), lambda acc, p_value: acc - F.log(p_value)
    )
    max_surprisal = -F.log(F.array_min("segments.p_value"))
    return scored.withColumn(
        "evidence", F.log1p(F.greatest(total_surprisal, max_surprisal))
    )
