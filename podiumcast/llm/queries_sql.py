"""Naive DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_TOKENS = r"regexp_extract_all(lower(text), '[\pL\pN\pM]+')"

# Compare the aligned 13-token windows on each diagonal exhaustively, without seed matching.
BENCHMARK_CONTAMINATION = f"""
    WITH words AS (
        SELECT doc_id, len(tokens) AS n, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT doc_id, {_TOKENS} AS tokens FROM documents)),
    items AS (
        SELECT item_id, len(tokens) AS n, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT min(item_id) AS item_id, {_TOKENS} AS tokens FROM benchmark GROUP BY ALL)),
    diagonals AS (
        SELECT doc_id, item_id, w.n AS doc_length, i.n AS item_length, w.place - i.place AS shift,
               list(i.place) AS equal
        FROM words w JOIN items i USING (token) GROUP BY ALL HAVING count(*) >= 8),
    windows AS (
        SELECT *, unnest(range(greatest(1, 1 - shift), least(item_length, doc_length - shift) - 11)) AS start
        FROM diagonals),
    found AS (
        SELECT doc_id, item_id FROM windows
        WHERE len([place FOR place IN equal IF place BETWEEN start AND start + 12]) >= 11
        UNION
        SELECT doc_id, item_id FROM diagonals WHERE len(equal) = item_length)
    SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
           min(item_id) AS first_item_id
    FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

_HIDDEN = r"!--.*?(-->|\z)|script\b.*?(</script>|\z)|style\b.*?(</style>|\z)"
_INLINE = r"/?(a|abbr|b|code|em|i|small|span|strong|sub|sup|u)\b[^<>]*>"

PAGES_WITHOUT_BOILERPLATE = rf"""
    WITH blocks AS (
        SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
               regexp_split_to_array(regexp_replace(html, '(?is)<({_HIDDEN}|{_INLINE})', '', 'g'),
                                     '<[/!A-Za-z][^<>]*>') AS parts
        FROM pages),
    texts AS (
        SELECT page_id, host, parts, count(*) OVER (PARTITION BY host) AS total,
               flatten([string_split(part, chr(10)) FOR part IN parts IF part != '']) AS lines
        FROM blocks),
    each_line AS (
        SELECT page_id, host, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM texts),
    counted AS (
        SELECT *, count(DISTINCT page_id) OVER (PARTITION BY host, bare) AS n_pages
        FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM each_line)),
    cleaned AS (
        SELECT page_id, string_agg(line, chr(10) ORDER BY place) FILTER (NOT banned) AS kept,
               count(*) FILTER (banned) AS dropped
        FROM (SELECT *, host != '' AND bare != '' AND n_pages >= 5 AND n_pages / total > 0.05 AS banned
              FROM counted)
        GROUP BY page_id)
    SELECT page_id, host, if(parts IS NULL, NULL, coalesce(kept, '')) AS text,
           coalesce(dropped, 0) AS n_dropped_lines
    FROM texts LEFT JOIN cleaned USING (page_id)"""

QUALITY_VERDICTS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    runs AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
               unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
        FROM texts),
    repeated AS (FROM runs WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT inside) AS repeats
        FROM (SELECT doc_id, unnest(range(place, place + 3)) AS inside FROM repeated) GROUP BY doc_id),
    commonest AS (
        SELECT doc_id, max(n) AS top_word
        FROM (SELECT doc_id, count(*) AS n FROM runs GROUP BY doc_id, a) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           NOT (base_failed
                OR 2 * n_dup_lines > len(lines)
                OR top_word > 0.3 * n_words
                OR n_symbols > 0.1 * n_words
                OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words
                OR len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) > 0.3 * n_words
                OR 2 * len(regexp_extract_all(body, '[A-Z]')) > word_chars
                OR len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')])
                   > greatest(2, 0.3 * len(lines))) AS kept
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN commonest USING (doc_id)"""
