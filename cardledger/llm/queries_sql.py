"""DuckDB equivalents of the query outputs that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_QUALITY_COUNTS_SQL = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split),
duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)),
repeated AS (
    SELECT doc_id, i FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT i) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS i FROM repeated) GROUP BY doc_id)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    coalesce(duplicates.n, 0) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN duplicates USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

# DuckDB has no built-in CRC-32, so fold assignment computes it bit by bit from the polynomial.
ADD_ONE_SCORES_SQL = f"""
WITH lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
bits AS (
    SELECT doc_id, flatten([[ascii(digit) >> k & 1 FOR k IN range(8)]
        FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents),
folds AS (
    SELECT doc_id, xor(4294967295, list_reduce(list_prepend(4294967295, bits),
        lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384))) % 7 = 2 AS held_out
    FROM bits),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_EXPR}, '')) AS token
    FROM lowered JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

DEDUPLICATED_WORDS_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, list(word) OVER w AS passage FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeated AS (
    SELECT doc_id, i FROM windows WHERE len(passage) = 35
    QUALIFY count(*) OVER (PARTITION BY array_to_string(passage, ' ')) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(i, i + 35)) AS i FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS text
    FROM placed ANTI JOIN covered USING (doc_id, i) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
