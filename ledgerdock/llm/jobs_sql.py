"""DuckDB reference queries for testing the exactly reproducible parts of the corpus jobs' output."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_DOCS_CTE = """docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text, source FROM documents)"""
_FIVE_WORD_WINDOW = "list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)"

DOCUMENT_AND_SOURCE_SIZES = f"""
WITH {_DOCS_CTE}
SELECT doc_id, len(regexp_extract_all(text, {_WORD_PATTERN})) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM docs"""

WORD_MODEL_SCORES = f"""
WITH {_DOCS_CTE},
tokens AS (SELECT n, doc_id, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), '')) AS token FROM docs),
counts AS (SELECT token, count(*) AS seen FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY n, doc_id, train_tokens"""
"""Requires a ``held_out`` table of document ids, because DuckDB has no CRC-32 function."""

TEXT_MEASURES = f"""
WITH {_DOCS_CTE},
split AS (
    SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM docs),
placed AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (SELECT n, place, {_FIVE_WORD_WINDOW} AS phrase FROM placed),
twins AS (SELECT n, place FROM windows WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1),
repeats AS (
    SELECT n, count(DISTINCT covered) AS repeated
    FROM (SELECT n, unnest(range(place, place + 5)) AS covered FROM twins) GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (n)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_DOCS_CTE},
split AS (SELECT n, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM docs),
placed AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT n, {_FIVE_WORD_WINDOW} AS shingle
    FROM placed QUALIFY len(shingle) = 5 OR place = 1),
sized AS (SELECT n, shingle, count(*) OVER (PARTITION BY n) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.n AS a, b.n AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(n, other_id) AS (SELECT n, doc_id FROM docs UNION SELECT b, other_id FROM reached JOIN links ON a = n)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE n = docs.n) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN (SELECT n, min(other_id) AS component_id FROM reached GROUP BY n) USING (n)"""
