"""Filter URLs with a curated allow/block list, falling back to mined association rules.

FP-growth finds token sets that frequently co-occur with a verdict. The rules that
survive pruning are applied in order of confidence and support, as in Liu, Hsu and Ma, "Integrating
Classification and Association Rule Mining" (1998).
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import materialize
from podiumcast.llm.urls import url_host, url_path, url_tokens
from podiumcast.operators.relational import skew_aware_join, join_lookup

VERDICTS = ("allow", "block")
RULE_SCHEMA = "tokens array<string>, verdict string, support long, confidence double, anchor string"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds and input size limits for association rule mining.

    A rule must correctly classify at least a ``min_support`` fraction of the examples, and no fewer
    than ``min_examples``. Distinct labelled URLs are hash-sampled down to about ``max_examples``.
    An example with n frequent tokens has 2^n subsets, so mining uses only its ``max_tokens`` most
    informative tokens. Matching always uses every token of every URL.
    """

    min_support: float = 0.005
    min_examples: int = 5
    min_confidence: float = 0.9
    max_examples: int = 1_000_000
    max_tokens: int = 12


def match_url_list(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each distinct URL that matches a list entry.

    Each ``url_list`` entry has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host
    or its subdomains by path prefix. The longest entry takes precedence, and ties resolve to block.
    """
    entries = materialize(
        url_list.selectExpr(
            "lower(host) AS domain", "path AS prefix", "verdict"
        ).dropna()
    )
    max_depth = entries.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    url_parts = urls.select(
        "url",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    candidates = join_lookup(
        url_parts.withColumn("domain", F.explode(domains)), entries, ["domain"], "inner"
    )
    rule = F.concat("domain", "prefix")
    best = F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias("best")
    matches = candidates.filter(F.col("path").startswith(F.col("prefix")))
    return matches.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def mine_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine association rules from ``url`` and ``verdict`` rows and return them in ``RULE_SCHEMA``.

    Rows are deduplicated, and those with a null URL or a verdict other than allow or block are
    dropped. The result is empty if no examples remain.
    """
    examples = (
        labelled.select("url", "verdict")
        .filter(F.col("verdict").isin(*VERDICTS))
        .dropna()
        .distinct()
    )
    examples = materialize(examples)
    num_examples = examples.count()
    if num_examples > settings.max_examples:
        examples = examples.filter(
            F.pmod(F.xxhash64("url"), num_examples) < settings.max_examples
        )
        num_examples = examples.count()
    min_count = max(
        settings.min_examples, math.ceil(settings.min_support * num_examples), 1
    )
    if num_examples < min_count:
        return labelled.sparkSession.createDataFrame([], RULE_SCHEMA)

    baskets = materialize(_build_baskets(examples, min_count, settings.max_tokens))
    frequent_itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / num_examples).fit(baskets).freqItemsets
    )
    itemsets = materialize(
        frequent_itemsets.select(F.array_sort("items").alias("items"), "freq")
    )
    rules = _derive_confident_rules(itemsets, settings.min_confidence)
    rules = materialize(_with_anchors(_filter_closed_rules(rules), itemsets))
    return materialize(_drop_redundant_rules(rules))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matched ``url`` with its best rule's ``tokens``, ``verdict`` and ``confidence``.

    Rules are ranked by confidence, then support. Remaining ties resolve to block.
    """
    matches = _join_matching_rules(
        urls.select("url", url_tokens(F.col("url")).alias("own")), rules
    )
    best = F.max(F.struct("confidence", "support", "verdict", "tokens")).alias("best")
    return (
        matches.groupBy("url")
        .agg(best)
        .select("url", "best.tokens", "best.verdict", "best.confidence")
    )


def filter_urls(
    pages: DataFrame,
    url_list: DataFrame,
    labelled: DataFrame | None = None,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Classify each row's ``url`` using the list, then the mined rules, defaulting to allow.

    If ``labelled`` is omitted, the list matches serve as training labels, so the rules generalize the
    list to similar URLs. Returns ``page_id``, ``host``, ``path``, the list's ``rule`` and the ``verdict``,
    plus ``mined_rule`` and ``confidence`` when a mined rule set the verdict. A null URL has an empty
    host and path and is allowed. All rows are returned, including duplicates, and other input columns
    are ignored. Long URLs are not truncated, and empty input produces empty output.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    list_matches = materialize(match_url_list(pages, url_list))
    rules = mine_rules(list_matches if labelled is None else labelled, settings)
    rule_matches = match_rules(pages, rules).withColumnRenamed("verdict", "mined")
    is_unlisted = F.col("rule").isNull()
    return skew_aware_join(
        pages, list_matches.join(rule_matches, "url", "full"), ["url"]
    ).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict"),
        F.when(is_unlisted, F.array_join("tokens", " ")).alias("mined_rule"),
        F.when(is_unlisted, F.col("confidence")).alias("confidence"),
    )


def _build_baskets(examples: DataFrame, min_count: int, max_tokens: int) -> DataFrame:
    """Build an ``items`` array per example from its verdict and most informative frequent tokens."""
    tokens = examples.select(
        "url", "verdict", F.explode(url_tokens(F.col("url"))).alias("token")
    )
    block_rate = F.avg((F.col("verdict") == "block").cast("int"))
    token_score = F.abs(block_rate - examples.select(block_rate).first()[0]) * F.sqrt(
        F.count("*")
    )
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("n"), token_score.alias("surprise")
    )
    frequent_tokens = materialize(token_stats.filter(F.col("n") >= min_count))
    ranked = F.sort_array(
        F.collect_list(F.when(F.col("n") > 0, F.struct("surprise", "token"))), asc=False
    )
    per_example = (
        join_lookup(tokens, frequent_tokens, ["token"])
        .groupBy("url", "verdict")
        .agg(ranked.alias("ranked"))
    )
    return per_example.selectExpr(
        f"array_append(slice(ranked.token, 1, {max_tokens}), verdict) AS items"
    )


def _derive_confident_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    verdicts = F.lit(list(VERDICTS))
    split_itemsets = itemsets.select(
        F.array_except("items", verdicts).alias("tokens"),
        F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
        "freq",
    ).filter("size(tokens) > 0")
    antecedent_counts = split_itemsets.filter("verdict IS NULL").selectExpr(
        "tokens", "freq AS matched"
    )
    rules = split_itemsets.filter("verdict IS NOT NULL").join(
        antecedent_counts, "tokens"
    )
    rules = rules.selectExpr(
        "tokens", "verdict", "freq AS support", "freq / matched AS confidence"
    )
    return materialize(rules.filter(F.col("confidence") >= min_confidence))


def _filter_closed_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose examples all share an extra token, since there is no evidence for URLs without it."""
    subsets = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    return rules.join(rules.withColumn("tokens", subsets), rules.columns, "left_anti")


def _with_anchors(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add ``anchor``, the rule's rarest token, which is its key in the inverted index."""
    token_counts = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS token", "freq"
    )
    rule_tokens = join_lookup(
        rules.withColumn("token", F.explode("tokens")), token_counts, ["token"], "inner"
    )
    return rule_tokens.groupBy(*rules.columns).agg(
        F.min(F.struct("freq", "token"))["token"].alias("anchor")
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules dominated by a rule with a proper subset of their tokens and equal or higher confidence."""
    pairs = _join_matching_rules(
        rules.selectExpr("tokens AS own", "confidence AS own_confidence"), rules
    )
    dominated = pairs.filter(
        "size(tokens) < size(own) AND confidence >= own_confidence"
    )
    dominated = dominated.selectExpr("own AS tokens", "own_confidence AS confidence")
    return rules.join(dominated, dominated.columns, "left_anti").select(rules.columns)


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``own`` column, using the inverted index."""
    candidates = join_lookup(
        df.withColumn("anchor", F.explode_outer("own")), rules, ["anchor"], "inner"
    )
    return candidates.filter("size(array_except(tokens, own)) = 0")
