"""Detect benchmark contamination in training text with spaced seeds, using only built-in Spark functions.

Tokens are lowercased runs of letters and digits. A seed hashes the tokens at a mask's 1 positions,
so it tolerates substitutions at the 0 positions. Training seeds are joined to benchmark seeds, and
each hit is then verified by comparing the surrounding tokens. See Kucherov, Noé and
Roytberg, "Multiseed Lossless Filtration" (2005).
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import materialize
from podiumcast.llm.expressions import let
from podiumcast.operators.relational import join_lookup

# Gives a false positive rate of about 2% for 25 million benchmark seeds.
_BLOOM_FILTER_WORDS = 2**22


@dataclass(frozen=True)
class SeedSettings:
    """Spaced seed settings. An overlap is ``window`` consecutive tokens with at most ``substitutions`` mismatches.

    The masks must have equal length and together detect every overlap, wherever its substitutions occur.
    """

    masks: tuple[str, ...] = ("11110011", "11010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if {len(mask) for mask in self.masks} != {self.span} or self.span > self.window:
            raise ValueError("Masks must be equally long and fit into the window")
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            shifted_masks = (
                "0" * shift + mask
                for mask in self.masks
                for shift in range(self.margin + 1)
            )
            if all(
                any(mask[pos : pos + 1] == "1" for pos in mismatch_positions)
                for mask in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatch_positions}"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """Maximum number of tokens a window can extend past its seed on either side."""
        return self.window - self.span


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` and overlapping ``item_id``, with ``seed_hits`` and ``first_token``.

    ``first_token`` is the zero-based position of the first verified seed in the document. Items shorter
    than the window require a full exact match. Items shorter than the masks are too short to indicate
    contamination and are ignored, as is null or empty text. A passage shared by several items is
    attributed to the smallest ``item_id``. Rows with the same ``doc_id`` count as one document.
    """
    benchmark_seeds = _extract_seeds(
        benchmark.selectExpr("item_id AS id", "text"), settings
    )
    short_length = F.when(F.col("length") < settings.window, F.col("length")).alias(
        "short_length"
    )
    seed_index = benchmark_seeds.groupBy(
        "seed", F.col("around").alias("expected"), short_length
    )
    seed_index = materialize(seed_index.agg(F.min("id").alias("item_id")))

    candidates = _apply_bloom_filter(
        _extract_seeds(docs.selectExpr("doc_id AS id", "text"), settings), seed_index
    )
    verified = join_lookup(candidates, seed_index, ["seed"], "inner").filter(
        _is_overlap(settings)
    )
    return verified.groupBy(F.col("id").alias("doc_id"), "item_id").agg(
        F.count("*").alias("seed_hits"),
        F.min("position").cast("long").alias("first_token"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, and the count and smallest id of overlapping items.

    Rows with the same ``doc_id``, including null, get the same result. Null and empty texts never match,
    and long texts are searched in full. Extra columns are ignored, and empty input produces empty output.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, settings).groupBy(
        _document_key().alias("key")
    )
    overlap_stats = materialize(
        overlaps_by_doc.agg(
            F.count("*").alias("n"), F.min("item_id").alias("first_item_id")
        )
    )
    return join_lookup(
        docs.select("doc_id", _document_key().alias("key")), overlap_stats, ["key"]
    ).select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "first_item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_keys = materialize(
        find_overlaps(docs, benchmark, settings)
        .select(_document_key().alias("key"))
        .distinct()
    )
    keyed_docs = docs.select(_document_key().alias("key"), F.struct("*").alias("row"))
    return join_lookup(
        keyed_docs, contaminated_keys, ["key"], "left_anti", width=0.25
    ).select("row.*")


def _document_key() -> Column:
    """Return a null-safe join key for ``doc_id``."""
    return F.struct("doc_id")


def _extract_seeds(texts: DataFrame, settings: SeedSettings) -> DataFrame:
    """Return one row per position and mask, with the ``seed`` and its surrounding token hashes in ``around``.

    ``around`` is null-padded at text boundaries. Codegen builds it only for rows that pass the next join.
    """
    words = F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )
    padding = F.array_repeat(F.lit(None).cast("long"), settings.margin)
    tokens = F.concat(
        padding, F.transform(words, lambda word: F.xxhash64(word)), padding
    )
    length = F.size("tokens") - 2 * settings.margin
    position = F.col("position")
    positions = F.when(
        length >= settings.span, F.sequence(F.lit(0), length - settings.span)
    )

    def compute_seed(mask_index: int, mask: str) -> Column:
        selected_tokens = (
            F.get("tokens", position + offset)
            for offset, bit in enumerate(mask, settings.margin)
            if bit == "1"
        )
        return F.xxhash64(F.lit(mask_index), *selected_tokens)

    context = F.slice("tokens", position + 1, settings.margin + settings.window)
    return (
        texts.select("id", tokens.alias("tokens"))
        .withColumn("position", F.explode(positions))
        .withColumn(
            "seed",
            F.explode(
                F.array(
                    *(
                        compute_seed(*indexed_mask)
                        for indexed_mask in enumerate(settings.masks)
                    )
                )
            ),
        )
        .select(
            "id", "position", "seed", length.alias("length"), context.alias("around")
        )
    )


def _apply_bloom_filter(doc_seeds: DataFrame, seed_index: DataFrame) -> DataFrame:
    """Keep rows whose seed is in ``seed_index``, plus a few false positives, without shuffling ``doc_seeds``.

    Uses a blocked Bloom filter that sets three bits per seed in one 64-bit word. At most
    ``_BLOOM_FILTER_WORDS`` words are broadcast, regardless of benchmark size.
    """
    word_index = F.pmod("seed", _BLOOM_FILTER_WORDS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = F.broadcast(
        seed_index.groupBy(word_index.alias("word")).agg(
            F.bit_or(bitmask).alias("taken")
        )
    )
    return doc_seeds.join(
        bloom_filter,
        (word_index == F.col("word")) & (bitmask.bitwiseAND(F.col("taken")) == bitmask),
        "semi",
    )


def _is_overlap(settings: SeedSettings) -> Column:
    """Check whether any window around a seed hit fits in both texts and is within the substitution limit."""

    def has_overlap(match_flags: Column) -> Column:
        def window_matches(start: Column) -> Column:
            mismatches = F.replace(
                F.substring(match_flags, start + 1, settings.window), F.lit("1")
            )
            return mismatches.isin(
                ["0" * count for count in range(settings.substitutions + 1)]
            )

        short_item_match = match_flags.contains(
            F.repeat(F.lit("1"), F.col("short_length"))
        )
        return F.coalesce(
            short_item_match,
            F.exists(F.lit(list(range(settings.margin + 1))), window_matches),
        )

    # One character per position: "1" for a match, "0" for a substitution, "." if out of bounds in either text.
    token_matches = F.zip_with(
        "around", "expected", lambda actual, expected: (actual == expected).cast("int")
    )
    return let(F.array_join(token_matches.cast("array<string>"), "", "."), has_overlap)
