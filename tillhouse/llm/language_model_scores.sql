WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), tokens AS (
    SELECT doc_id, place, word, lag(word, 1, '') OVER reading AS previous, lag(word, 2, '') OVER reading AS earlier
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS all_words,
        count(*) FILTER (place = 1) OVER () - 1 AS texts,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigram,
        count(*) OVER (PARTITION BY word, previous) - count(*) OVER (PARTITION BY word, previous, doc_id) AS bigram,
        count(*) OVER (PARTITION BY word, previous, earlier)
            - count(*) OVER (PARTITION BY word, previous, earlier, doc_id) AS trigram
    FROM tokens
), scored AS (
    SELECT *, CASE
        WHEN trigram > 0 THEN trigram / coalesce(lag(bigram) OVER reading, texts)
        WHEN bigram > 0 THEN 0.4 * bigram / coalesce(lag(unigram) OVER reading, texts)
        ELSE 0.16 * greatest(unigram, 0.4) / greatest(all_words, 1)
    END AS score
    FROM elsewhere WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unigram = 0) AS n_unknown_words,
    count(*) FILTER (trigram = 0) + count(*) FILTER (bigram = 0) AS n_backoffs,
    coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
