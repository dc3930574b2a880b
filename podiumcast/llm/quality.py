"""Text quality rules, applied as a cascade that short-circuits at the first rejection.

Each rule is first profiled on a sample. The cascade is then built greedily by picking the rule that
rejects the most remaining sample texts per unit of time. Rule order affects only the cost, never
which texts are kept. The rules are language-agnostic.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import ensure_importable_on_workers
from podiumcast.llm.text import as_utf8, select_id_and_text, map_chunks, text_column

SAMPLE_SIZE = 2_000

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_WORD_WITHOUT_LETTER = regex.compile(r"[ \t-\r][^\p{L} \t-\r]++(?!\p{L})")


class TextMetrics:
    """Lazily computed quality metrics for a single text.

    Words are split on ASCII whitespace, and lines on ``\\n``.
    """

    def __init__(self, utf8: bytes):
        self.utf8 = utf8

    @cached_property
    def words(self) -> list[bytes]:
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.utf8.translate(None, _WHITE_SPACE).decode())

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a trigram that occurs more than once."""
        first_index_by_trigram: dict[tuple, int] = {}
        trigrams = zip(self.words, self.words[1:], self.words[2:])
        first_indices = np.fromiter(
            map(first_index_by_trigram.setdefault, trigrams, range(self.n_words)),
            np.int64,
        )
        if len(first_index_by_trigram) == len(first_indices):
            return 0
        is_repeated = np.bincount(first_indices)[first_indices] > 1
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))

    @property
    def n_top_word(self) -> int:
        """Number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)

    @property
    def n_letterless_words(self) -> int:
        return len(_WORD_WITHOUT_LETTER.findall(f" {self.utf8.decode()}"))

    @property
    def n_cut_off_lines(self) -> int:
        """Number of lines ending in an ellipsis, which is typical of truncated previews."""
        return sum(
            line.rstrip().endswith((b"...", "…".encode())) for line in self.lines
        )

    def count_of(self, ascii_characters: bytes) -> int:
        return len(self.utf8) - len(self.utf8.translate(None, ascii_characters))


Rule = Callable[[TextMetrics], bool]

# Each rule returns True to reject a text. Most follow Rae et al., "Scaling Language Models" (2021), appendix A.
RULES: dict[str, Rule] = {
    "too_few_words": lambda metrics: metrics.n_words < 50,
    "repeated_phrases": lambda metrics: 2 * metrics.n_repeat_words > metrics.n_words,
    "repeated_lines": lambda metrics: 2 * metrics.n_dup_lines > len(metrics.lines),
    "repeated_word": lambda metrics: metrics.n_top_word > 0.3 * metrics.n_words,
    "many_symbols": lambda metrics: metrics.n_symbols > 0.1 * metrics.n_words,
    "odd_word_length": lambda metrics: not 2 * metrics.n_words
    <= metrics.word_chars
    <= 12 * metrics.n_words,
    "few_letters": lambda metrics: metrics.n_letterless_words > 0.3 * metrics.n_words,
    "capitals": lambda metrics: 2
    * metrics.count_of(bytes(range(ord("A"), ord("Z") + 1)))
    > metrics.word_chars,
    "cut_off_lines": lambda metrics: metrics.n_cut_off_lines
    > max(2, 0.3 * len(metrics.lines)),
}


class CascadeStep(NamedTuple):
    """A rule in the cascade, with its mean runtime per text and its standalone rejection rate."""

    rule: str
    microseconds: float
    selectivity: float


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> list[CascadeStep]:
    """Profile each rule on about ``sample_size`` texts and order the rules by rejections per unit of time.

    Rules are timed on the executors without sharing cached metrics. Only the totals for each
    combination of rule outcomes are collected to the driver.
    """

    def profile_chunk(chunk: pa.RecordBatch) -> dict:
        rejected, elapsed_ns = [], []
        for utf8 in as_utf8(chunk["text"]):
            timestamps = [time.perf_counter_ns()]
            outcomes = []
            for rule in rules.values():
                outcomes.append(bool(rule(TextMetrics(utf8))))
                timestamps.append(time.perf_counter_ns())
            rejected.append(outcomes)
            elapsed_ns.append(np.diff(timestamps))
        return {"rejected": rejected, "nanoseconds": elapsed_ns}

    if not rules:
        return []
    sample = select_id_and_text(
        docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    )
    profiles = map_chunks(
        sample, profile_chunk, "rejected array<boolean>, nanoseconds array<long>"
    )
    total_ns = F.array(*(F.sum(F.col("nanoseconds")[i]) for i in range(len(rules))))
    outcome_stats = (
        profiles.groupBy("rejected")
        .agg(F.count("*").alias("texts"), total_ns.alias("spent"))
        .collect()
    )
    rejected, text_counts, elapsed_ns = (
        np.array([row[i] for row in outcome_stats], np.int64) for i in range(3)
    )
    shape = (len(outcome_stats), len(rules))
    return order_rules(
        list(rules),
        rejected.reshape(shape),
        text_counts,
        elapsed_ns.reshape(shape).sum(axis=0),
    )


def order_rules(
    names: Sequence[str],
    rejected: np.ndarray,
    text_counts: np.ndarray,
    elapsed_ns: np.ndarray,
) -> list[CascadeStep]:
    """Order rules greedily, where ``text_counts[i]`` texts were rejected by the rules flagged in ``rejected[i]``.

    Rules that reject no additional texts are ordered by ascending cost.
    """
    total = max(text_counts.sum(), 1)
    steps = []
    pending_rules = list(range(len(names)))
    remaining_counts = text_counts
    while pending_rules:
        gain = remaining_counts @ rejected / np.maximum(elapsed_ns, 1)
        best = min(pending_rules, key=lambda i: (-gain[i], elapsed_ns[i]))
        steps.append(
            CascadeStep(
                names[best],
                elapsed_ns[best] / total / 1e3,
                text_counts @ rejected[:, best] / total,
            )
        )
        pending_rules.remove(best)
        remaining_counts = remaining_counts * (1 - rejected[:, best])
    return steps


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = (),
    cascade: Sequence[CascadeStep] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``TextMetrics`` named in ``measures``, ``rejected_by`` and ``kept``.

    ``rejected_by`` is the first rule in the cascade that rejects the text, so it is deterministic only
    when ``cascade`` is provided. A null or empty text has no words, and all its metrics are 0. Long texts
    are not truncated, rows with duplicate or null ids are evaluated independently, and other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    ordered_rules = [
        (step.rule, rules[step.rule]) for step in cascade or plan_cascade(docs, rules)
    ]

    def evaluate_chunk(chunk: pa.RecordBatch) -> dict:
        reasons = []
        values = np.empty((len(measures), len(chunk)), np.int64)
        for row_index, metrics in enumerate(map(TextMetrics, as_utf8(chunk["text"]))):
            reasons.append(
                next(
                    (name for name, rejects in ordered_rules if rejects(metrics)), None
                )
            )
            values[:, row_index] = [getattr(metrics, measure) for measure in measures]
        metric_columns = dict(zip(measures, values))
        return {
            "doc_id": chunk["doc_id"],
            **metric_columns,
            "rejected_by": pa.array(reasons, pa.string()),
        }

    schema = ", ".join(
        [
            "doc_id long",
            *(f"{measure} long" for measure in measures),
            "rejected_by string",
        ]
    )
    return map_chunks(select_id_and_text(docs), evaluate_chunk, schema).withColumn(
        "kept", F.col("rejected_by").isNull()
    )


def drop_low_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns. Each row is evaluated on its text alone."""
    ordered_rules = [rules[step.rule] for step in plan_cascade(docs, rules)]

    @F.arrow_udf("boolean")
    def passes_rules(texts: pa.Array) -> pa.Array:
        text_metrics = map(TextMetrics, as_utf8(texts))
        return pa.array(
            [
                not any(rejects(metrics) for rejects in ordered_rules)
                for metrics in text_metrics
            ],
            pa.bool_(),
        )

    ensure_importable_on_workers(docs.sparkSession)
    return docs.filter(passes_rules(text_column()))
