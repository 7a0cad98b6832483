"""DuckDB SQL for the ``documents`` quality report, using the default thresholds."""

from larder.llm.quality import STOP_WORDS

QUALITY_RULES = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS three
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM twins)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           len(list_filter(words, lambda word: lower(word) IN {STOP_WORDS})) AS n_stop_words,
           len(list_filter(words, lambda word: regexp_matches(word, '\pL'))) AS n_letter_words,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[ \t]*[-*•‣◦] ')))
               AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')))
               AS n_ellipsis_lines,
           coalesce(covered, 0) AS n_repeat_words
    FROM parts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           concat_ws(',',
               if(n_words < 50, 'n_words', NULL),
               if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
               if(n_symbols / greatest(n_words, 1) > 0.1, 'symbol_ratio', NULL),
               if(n_stop_words / greatest(n_words, 1) < 0.06, 'stop_word_ratio', NULL),
               if(n_letter_words / greatest(n_words, 1) < 0.8, 'letter_word_ratio', NULL),
               if(n_capitals / greatest(word_chars, 1) > 0.4, 'capital_ratio', NULL),
               if(n_repeat_words / greatest(n_words, 1) > 0.5, 'repeat_word_ratio', NULL),
               if(n_dup_lines / greatest(n_lines, 1) > 0.4, 'dup_line_ratio', NULL),
               if(n_bullet_lines / greatest(n_lines, 1) > 0.9, 'bullet_line_ratio', NULL),
               if(n_ellipsis_lines / greatest(n_lines, 1) > 0.3, 'ellipsis_line_ratio', NULL)
           ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM judged
"""
