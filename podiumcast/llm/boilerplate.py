"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions.

Text is split on ``\\n``, and lines are compared by 64-bit hash after trimming whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import materialize
from podiumcast.operators.relational import skew_aware_join, join_lookup

MAX_RATIO = 0.05
MIN_PAGES = 5

_WHITESPACE = " \t\r\x0b\x0c"


def find_boilerplate_lines(
    pages: DataFrame,
    host: str | Column = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a host's pages.

    Returns ``site`` and ``line`` (both hashes), ``n_pages`` and ``ratio``. A line must also appear on at
    least ``min_pages`` pages, otherwise every line of a small site would count as boilerplate. Map-side
    partial aggregation keeps a large site from becoming a hot key.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    site_pages = pages.select(_host_hash(host).alias("site"), "text").filter(
        "site IS NOT NULL"
    )
    page_counts = site_pages.groupBy("site").agg(F.count("*").alias("total"))
    distinct_lines = F.array_distinct(
        F.transform(_split_lines(F.col("text")), _line_hash)
    )
    lines = site_pages.select("site", F.explode(distinct_lines).alias("line")).filter(
        "line IS NOT NULL"
    )
    line_counts = lines.groupBy("site", "line").agg(F.count("*").alias("n_pages"))
    frequent_lines = skew_aware_join(
        line_counts.filter(F.col("n_pages") >= min_pages),
        page_counts,
        ["site"],
        "inner",
    )
    line_ratios = frequent_lines.selectExpr(
        "site", "line", "n_pages", "n_pages / total AS ratio"
    )
    return line_ratios.filter(F.col("ratio") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    host: str | Column = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines found by ``find_boilerplate_lines`` from ``text`` and count them in ``n_dropped_lines``.

    Each row is one page, so duplicate rows and null texts count towards their site's total. All rows
    and their other columns are preserved, even if every line is removed. Null texts, blank lines and
    pages with a null or empty host are unchanged. An existing ``n_dropped_lines`` column is overwritten.
    Long pages are not truncated, and empty input produces empty output.
    """
    # The collected list is bounded by the site's mean lines per page divided by max_ratio.
    lines_by_site = find_boilerplate_lines(pages, host, max_ratio, min_pages).groupBy(
        "site"
    )
    blocklists = materialize(
        lines_by_site.agg(F.sort_array(F.collect_list("line")).alias("banned"))
    )
    avg_row_bytes = blocklists.select(F.avg(8 * F.size("banned") + 64)).first()[0] or 0
    keyed_pages = pages.select(
        _host_hash(host).alias("site"), F.struct("*").alias("row")
    )
    joined = join_lookup(keyed_pages, blocklists, ["site"], width=avg_row_bytes / 200)

    text = F.col("row.text")
    with_lines = joined.select("row", "banned", _split_lines(text).alias("lines"))
    with_hashes = with_lines.withColumn("hashes", F.transform("lines", _line_hash))
    boilerplate_mask = F.transform(
        "hashes", lambda line_hash: _sorted_array_contains(F.col("banned"), line_hash)
    )
    content_lines = F.zip_with(
        "lines",
        boilerplate_mask,
        lambda line, is_boilerplate: F.when(~is_boilerplate, line),
    )
    cleaned = with_hashes.select(
        "row",
        F.size("lines").alias("before"),
        F.array_compact(content_lines).alias("kept"),
    )
    dropped_count = F.coalesce(F.col("before") - F.size("kept"), F.lit(0)).cast("long")
    row = (
        F.col("row")
        .withField("text", F.array_join("kept", "\n"))
        .withField("n_dropped_lines", dropped_count)
    )
    return cleaned.select(row.alias("row")).select("row.*")


def html_to_text(html: Column) -> Column:
    """Extract text from HTML, with one line per block element for line-level boilerplate detection.

    Comments, scripts and styles are removed. HTML entities are not decoded.
    """
    hidden_pattern = (
        r"!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z)"
    )
    inline_pattern = r"/?(?:a|abbr|b|code|em|i|small|span|strong|sub|sup|u)\b[^<>]*+>"
    blocks = F.split(
        F.regexp_replace(html, f"(?is)<(?:{hidden_pattern}|{inline_pattern})", ""),
        r"<[/!A-Za-z][^<>]*+>",
    )
    return F.array_join(F.array_remove(blocks, ""), "\n")


def _host_hash(host: str | Column) -> Column:
    hostname = (F.col(host) if isinstance(host, str) else host).cast("string")
    return F.when(hostname != "", F.xxhash64(hostname))


def _split_lines(text: Column) -> Column:
    return F.split(text.cast("string"), "\n")


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    return F.nullif(
        F.xxhash64(F.btrim(line, F.lit(_WHITESPACE))), F.xxhash64(F.lit(""))
    )


def _sorted_array_contains(values: Column, target: Column) -> Column:
    """Check whether a sorted array contains ``target``. Returns false if either argument is null.

    Uses binary search to keep the per-line cost low on very long pages.
    """

    def search_step(low: Column, exponent: Column) -> Column:
        probe = low + F.pow(F.lit(2), exponent).cast("int")
        return F.when(F.get(values, probe) <= target, probe).otherwise(low)

    exponents = F.sequence(F.floor(F.log2(F.size(values))), F.lit(0))
    return F.coalesce(
        F.get(values, F.aggregate(exponents, F.lit(0), search_step)) == target,
        F.lit(False),
    )
