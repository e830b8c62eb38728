"""DuckDB SQL equivalents of selected corpus queries, over the ``documents`` and ``benchmark`` views."""

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

RULE_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '{_NON_WHITESPACE_PATTERN}') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{_NON_WHITESPACE_PATTERN}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS words FROM numbered
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place - 7, place + 1)) AS place
        FROM (FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1)
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(text, '[A-Za-z]|[^\x00-\x7F]')) AS n_letters,
        len([1 FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_echo_words
    FROM texts LEFT JOIN repeats USING (doc_id)
), ledger AS (
    SELECT *, (
        (n_words < 20)::int
        + 2 * (100 * n_repeat_words > 30 * n_words)::int
        + 4 * (100 * n_symbols > 25 * n_words)::int
        + 8 * (100 * n_capitals > 60 * n_letters)::int
        + 16 * (100 * n_echo_words > 40 * n_words)::int
        + 32 * (100 * n_dup_lines > 30 * n_lines)::int
        + 64 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::int
        + 128 * (100 * n_letters < 60 * word_chars)::int
        + 256 * (n_words > 100000)::int
    )::bigint AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits & 3 > 0 AS base_failed,
    failure_bits & 31 = 0 AND bit_count(failure_bits) <= 1 AS kept, failure_bits, 'v2' AS policy
FROM ledger
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_NON_WHITESPACE_PATTERN}') AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 3 PRECEDING) AS shingle
    FROM numbered QUALIFY place >= least(4, n_words)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS last_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON last_id = links.doc_id
)
SELECT doc_id, size AS n_shingles, min(last_id) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_PATTERN}') AS words FROM documents
), stretches AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
    SELECT item_id, unnest([words[place : place + 9] FOR place IN range(1, greatest(2, len(words) - 8))]) AS words
    FROM (SELECT item_id::varchar AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_PATTERN}') AS words FROM benchmark)
    WHERE len(words) > 0
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT *, ahead[:size] AS words FROM stretches, (SELECT DISTINCT len(words) AS size FROM windows))
    JOIN windows USING (words)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_hit, len(item_ids) AS n_items,
    sha256(array_to_string(item_ids, ',')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts JOIN totals USING (doc_id)
"""
