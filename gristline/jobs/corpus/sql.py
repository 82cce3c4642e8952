"""DuckDB SQL equivalents of the corpus queries that have exact results."""

SENTENCE_RULE_LABELS = r"""
    WITH sentences AS (
        SELECT doc_id, unnest(range(len(pieces)))::int AS sentence_no,
               regexp_replace(lower(unnest(pieces)), '[\r\n]', ' ', 'g') AS sentence
        FROM (SELECT doc_id, regexp_split_to_array(text, '[.?!]') AS pieces FROM documents)
    )
    SELECT *, len(split(sentence, ' '))::int AS n_words,
           contains(sentence, 'with') OR contains(sentence, 'from') AS has_first,
           contains(sentence, 'that') OR contains(sentence, 'this') AS has_second,
           if(has_second, 2, has_first::int) AS label
    FROM sentences
"""

SENTENCE_LENGTH_SUMMARY = f"""
    WITH sentences AS ({SENTENCE_RULE_LABELS}), boxes AS (
        SELECT label, quantile_cont(n_words, 0.25) AS q1, median(n_words) AS median,
               quantile_cont(n_words, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM sentences GROUP BY label
    )
    SELECT label, count(*) AS n, q1, median, q3, min(n_words) FILTER (n_words >= low) AS lower_whisker,
           max(n_words) FILTER (n_words <= high) AS upper_whisker, count(*) FILTER (n_words < low) AS n_low,
           count(*) FILTER (n_words > high) AS n_high
    FROM sentences JOIN boxes USING (label) GROUP BY ALL
"""

CORPUS_CLEAN_TOKENS = r"""
    WITH lemmatised AS (
        SELECT doc_id, source, [
            CASE WHEN word IN ('is', 'are', 'was', 'were') THEN 'be' WHEN word IN ('has', 'had') THEN 'have'
                 WHEN word = 'these' THEN 'this' ELSE word END
            FOR word IN regexp_extract_all(
                lower(regexp_replace(coalesce(text, ''), '[^A-Za-z0-9\s\v]', '', 'g')), '[a-z0-9]{2,}')
            IF word NOT IN ('the', 'of', 'and', 'to', 'in', 'it', 'that', 'for', 'on', 'with')
        ] AS tokens
        FROM documents
    )
    SELECT doc_id, source, coalesce(array_to_string(tokens, ' '), '') AS clean_text, len(tokens)::int AS n_tokens
    FROM lemmatised
"""

CORPUS_TOKEN_FREQUENCIES = """
    SELECT token, count(*) AS frequency FROM (SELECT unnest(split(text, ' ')) AS token FROM documents) GROUP BY ALL
"""

CORPUS_SUMMARY = f"""
    SELECT (SELECT count(text) FROM documents) AS n_documents,
           (SELECT median(len(split(text, ' '))) FROM documents) AS median_tokens,
           coalesce(sum(frequency), 0)::bigint AS n_tokens, count(*) AS n_distinct,
           first(token ORDER BY frequency DESC, token) AS top_token, max(frequency) AS top_count
    FROM ({CORPUS_TOKEN_FREQUENCIES})
"""

TFIDF_WEIGHTS = r"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS term_count, (SELECT count(text) FROM documents) AS n
        FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM documents)
        WHERE term NOT IN ('the', 'of', 'and', 'to', 'in', 'is', 'it', 'that') GROUP BY doc_id, term
    ), vocabulary AS (
        SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf FROM counts GROUP BY term, n
        HAVING count(*) BETWEEN 2 AND 0.95 * n ORDER BY sum(term_count) DESC, term LIMIT 1000
    )
    SELECT doc_id, term, term_count,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
"""
