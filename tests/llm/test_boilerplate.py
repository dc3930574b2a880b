"""Tests for per-site boilerplate line removal."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podiumcast.llm.boilerplate import (
    find_boilerplate_lines,
    drop_boilerplate,
    html_to_text,
)
from podiumcast.llm.queries import pages_without_boilerplate
from podiumcast.llm.tables import read_corpus_table
from tests.comparison import get_sample_dir
from tests.llm.texts import collect_by_id, uses_python_udf


def reference_drop_boilerplate(
    pages: list[tuple], max_ratio: float, min_pages: int
) -> list[tuple]:
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for host, text in pages
        for line in {line.strip() for line in (text or "").split("\n")}
    )

    def clean_page(host, text):
        if not host or text is None:
            return text, 0
        line_counts = [
            (line, pages_per_line[host, line.strip()] if line.strip() else 0)
            for line in text.split("\n")
        ]
        content_lines = [
            line
            for line, n in line_counts
            if n < min_pages or n / pages_per_host[host] <= max_ratio
        ]
        return "\n".join(content_lines), len(line_counts) - len(content_lines)

    return [clean_page(*page) for page in pages]


def run_drop_boilerplate(spark, pages: list[tuple], **thresholds) -> list[tuple]:
    df = spark.createDataFrame(
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id long, host string, text string",
    )
    return [
        (row.text, row.n_dropped_lines)
        for row in sorted(drop_boilerplate(df, **thresholds).collect())
    ]


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    pages = [
        ("a", "menu\nhalf\n menu\r\n"),
        ("a", "half\nmenu"),
        ("a", "menu"),
        ("a", None),
        ("b", "menu\nmenu"),
    ]
    expected = [("half\n", 2), ("half", 1), ("", 1), (None, 0), ("menu\nmenu", 0)]
    assert run_drop_boilerplate(spark, pages, max_ratio=0.5, min_pages=2) == expected


@pytest.mark.parametrize("large", [False, True])
def test_random_sites_match_reference(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    lines = ["", " ", *(f"line {n}" for n in range(60))]
    hosts = ["hot"] * 4 + ["a", "b", "c", "", None]
    pages = [
        (rng.choice(hosts), "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for _ in range(300)
    ]
    pages += [
        ("long", "\n".join(map(str, range(0, 60_000, step)))) for step in (1, 2, 3, 3)
    ]
    assert run_drop_boilerplate(
        spark, pages, max_ratio=0.1, min_pages=3
    ) == reference_drop_boilerplate(pages, 0.1, 3)


def test_preserves_edge_case_rows_and_extra_columns(odd_docs, no_docs):
    result = drop_boilerplate(odd_docs, host="site")
    assert not uses_python_udf(result) and not uses_python_udf(
        find_boilerplate_lines(odd_docs, host="site")
    )
    assert sorted(result.drop("n_dropped_lines").collect()) == odd_docs.collect()
    assert drop_boilerplate(no_docs, host=F.lit("a")).isEmpty()


def test_html_to_text_converts_block_elements_to_lines(spark):
    html = '<title>T</title><script>x="</p>"</script><!-- <p>no --><p>a <B>bold</b> 1 < 2<br>next</p><style>p'
    assert (
        spark.range(1).select(html_to_text(F.lit(html))).first()[0]
        == "T\na bold 1 < 2\nnext"
    )


def test_sample_data_matches_reference(spark):
    sample_dir = str(get_sample_dir("sf0.1"))
    result = collect_by_id(pages_without_boilerplate(spark, sample_dir), "page_id")
    texts = (
        read_corpus_table(spark, sample_dir, "pages")
        .select("page_id", html_to_text(F.col("html")))
        .collect()
    )
    expected = reference_drop_boilerplate(
        [(result[page_id].host, text) for page_id, text in texts], 0.05, 5
    )
    assert [
        (result[page_id].text, result[page_id].n_dropped_lines) for page_id, _ in texts
    ] == expected
    assert any(count for _, count in expected)
