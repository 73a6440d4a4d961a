"""DuckDB reference implementations of the corpus queries, for the parts that can be expressed in SQL."""

from landfall.llm.quality import ALL_STOP_WORDS

_WORD = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, {_WORD}) AS words,
           list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM parts
), windows AS (
    SELECT *, word = lag(word) OVER in_text AS is_doubled,
           string_agg(word, ' ') OVER (in_text ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE place + 7 <= n_words QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered FROM repeats, range(8) steps(step) GROUP BY doc_id
), by_word AS (
    SELECT doc_id, count_if(is_doubled) AS n_doubled, count_if(lower(word) IN {sorted(ALL_STOP_WORDS)}) AS n_stop
    FROM windows GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 2.5 * n_words AND 12 * n_words AND 100 * n_symbols <= 15 * n_words
           AND 100 * n_doubled <= 40 * n_words AND 2 * n_dup_lines <= len(lines)
           AND (n_words < 50 OR 100 * n_stop >= 2 * n_words
               AND 10 * len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦]\s'))) <= 9 * len(lines)
               AND 2 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)\s*$'))) <= len(lines)
           ) AS kept
FROM parts LEFT JOIN covered USING (doc_id) LEFT JOIN by_word USING (doc_id)
"""

LISTED_URL_RULES = f"""
WITH parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWERCASE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, start, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, max_by(domain || start, length(domain || start)) AS rule,
       max_by(verdict, length(domain || start)) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY page_id, host, path
"""
