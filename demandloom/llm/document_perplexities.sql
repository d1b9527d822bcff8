WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), trigrams AS (
    SELECT *, lag(word) OVER in_text AS previous, lag(word, 2) OVER in_text AS earlier
    FROM places
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(previous) OVER (PARTITION BY previous, word)
            - count(previous) OVER (PARTITION BY previous, word, doc_id) AS c2,
        count(earlier) OVER (PARTITION BY earlier, previous, word)
            - count(earlier) OVER (PARTITION BY earlier, previous, word, doc_id) AS c3
    FROM trigrams
), scores AS (
    SELECT doc_id, c1, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
        WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text * pow(0.4e0, least(place, 3) - 2)
        ELSE greatest(c1, 0.4e0) / greatest(c0, 1) * pow(0.4e0, least(place, 3) - 1)
    END AS score
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown,
    coalesce(sum(log10(score)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
