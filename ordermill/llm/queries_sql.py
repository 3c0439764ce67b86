"""DuckDB equivalents of the `queries` that can be expressed in SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_UPPER}', '{_UPPER.lower()}')"


QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest(list_transform(range(1, len(words) - 3), lambda i: words[i : i + 4])) AS five
    FROM texts),
covered AS (
    SELECT doc_id, unnest(range(start, start + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM covered c WHERE c.doc_id = t.doc_id) AS n_repeat_words,
        len(lines) AS n_lines, length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals
    FROM texts t),
ledger AS (
    SELECT *, (n_words < 10)::BIGINT + 2 * (5 * n_repeat_words > n_words)::INT
        + 4 * (4 * n_symbols > n_words)::INT + 8 * (2 * n_dup_lines > n_lines)::INT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 20 * n_words)::INT
        + 32 * (5 * n_capitals > 3 * n_letters)::INT + 64 * (2 * n_letters < word_chars)::INT AS bits
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, bits % 4 > 0 AS base_failed,
    bits = 0 AS kept, bits AS failure_bits, 2 AS policy_version
FROM ledger
"""

QUALITY_RULE_ABLATIONS = f"""
WITH verdicts AS ({QUALITY_VERDICTS}),
rules (rule, bit) AS (VALUES ('too_few_words', 1), ('repeated_words', 2), ('symbol_heavy', 4),
    ('repeated_lines', 8), ('odd_word_length', 16), ('shouting', 32), ('few_letters', 64)),
failing AS (
    SELECT rule, count(*) AS n_failed, count(*) FILTER (failure_bits = bit) AS n_regained,
        sum(CASE WHEN failure_bits = bit THEN n_words ELSE 0 END)::BIGINT AS words_regained,
        bit_and(failure_bits - bit) AS others
    FROM verdicts JOIN rules ON failure_bits & bit > 0 GROUP BY rule)
SELECT * EXCLUDE (others),
    coalesce((SELECT string_agg(rule, ',' ORDER BY bit) FROM rules WHERE bit & others > 0), '')
        AS always_with
FROM failing
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: words[i + 1 : i + 5])) AS five
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(five) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (five) WHERE a.doc_id <> b.doc_id
    GROUP BY ALL HAVING 100 * count(*) >= 75 * (min(a.n_shingles + b.n_shingles) - count(*))),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""
