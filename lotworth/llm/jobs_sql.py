"""DuckDB SQL reference queries used to test the results of selected corpus jobs."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

BASE_QUALITY_MEASUREMENTS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM worded
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

WORDS_OUTSIDE_REPEATED_WINDOWS = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS run
    FROM worded
),
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, start + step AS place FROM repeats, range(20) AS steps(step)),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM worded
),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""
