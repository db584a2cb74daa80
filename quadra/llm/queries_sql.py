"""DuckDB SQL equivalents for the parts of the corpus queries that can be expressed in SQL."""

from quadra.llm.documents import WORD_PATTERN

WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"

# Water-filling: capping sources in ascending order of words per unit weight raises the level until it peaks at the
# solution, so the query takes the maximum level.
SOURCE_TARGETS_SQL = f"""
WITH sized AS (
    SELECT doc_id, source, len({WORDS_SQL}) AS size FROM documents
), weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER capped, 0))
         / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS level
    FROM weighted
    WINDOW capped AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN weighted ON sized.source IS NOT DISTINCT FROM weighted.source
"""

TEXT_COUNTS_SQL = f"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body, {WORDS_SQL} AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM documents
), windows AS (
    SELECT row, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS span
    FROM texts
), covered AS (
    SELECT row, unnest(range(start, start + 8)) AS place
    FROM (SELECT row, start FROM windows QUALIFY count(*) OVER (PARTITION BY row, span) > 1)
), repeats AS (
    SELECT row, count(DISTINCT place) AS n FROM covered GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(body) - length(regexp_replace(body, '{WORD_PATTERN}', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row)
"""
