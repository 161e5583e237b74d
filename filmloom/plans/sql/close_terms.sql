-- uses: query_terms, corpus_term_stats
-- DuckDB's distances count bytes, so both terms are first respelt with one byte per code point.
WITH pairs AS (
    SELECT q.term AS query_term, s.term,
           CASE WHEN length(q.term) <= 2 THEN 0 WHEN length(q.term) <= 5 THEN 1 ELSE 2 END AS allowed,
           array_to_string([chr(32 + instr(q.term, c)::INTEGER) FOR c IN split(q.term, '')], '') AS a,
           array_to_string([chr(32 + instr(q.term, c)::INTEGER) FOR c IN split(s.term, '')], '') AS b
    FROM (SELECT DISTINCT term FROM query_terms) q
    JOIN (SELECT DISTINCT term FROM corpus_term_stats) s
      ON abs(length(s.term) - length(q.term)) <= 2 AND length(translate(s.term, q.term, '')) <= 2
), measured AS (
    SELECT *, least(levenshtein(a, b), list_min(flatten([[
        damerau_levenshtein(a[:i - 1], b[:j - 1]) + 1 + damerau_levenshtein(a[i + 2:], b[j + 2:])
        FOR j IN range(1, length(b)) IF a[i:i + 1] = reverse(b[j:j + 1])]
        FOR i IN range(1, length(a))])))::INTEGER AS edits
    FROM pairs WHERE damerau_levenshtein(a, b) <= allowed
)
SELECT query_term, index_name, field, term, edits, df
FROM measured JOIN corpus_term_stats USING (term) WHERE edits <= allowed
