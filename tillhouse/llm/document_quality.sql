WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS first_word, unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS five
    FROM worded
), repeats AS (
    SELECT doc_id, count(DISTINCT first_word + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        len(regexp_extract_all(line, '[|·•›→]|\s[>/]\s')) AS separators,
        len(regexp_extract_all(line, '[#*$%&<>{}!?~^]')) AS marks
    FROM (SELECT doc_id, unnest(string_split(whole, chr(10))) AS line FROM worded)
), judged AS (
    SELECT *, CASE
        WHEN line_words = 0 THEN NULL
        WHEN length(line) <= 200 AND regexp_matches(lower(line), 'all rights reserved|©|copyright (\(c\) )?\d{4}'
            || '|(licensed|released) under|spdx-license-identifier|terms (of use|of service|and conditions)'
            || '|(privacy|cookie) policy|(uses?( of)?|accept( all)?) cookies|enable javascript'
            || '|javascript (is|must be) (disabled|enabled|required)|subscribe to our|lorem ipsum') THEN 'boilerplate'
        WHEN regexp_full_match(lower(line), '\PL*(home|menu|search|next( page)?|previous( page)?|read more|back to top'
            || '|skip to (main )?content|(log|sign) ?(in|out|up)|(about|contact) us|share( this)?( on \w+)?)\PL*')
            OR separators >= 2 AND line_words - separators <= 3 * (separators + 1) THEN 'navigation'
        WHEN line_words < 8 AND NOT regexp_matches(line, '[.!?:;…。！？؟।"''”’»)\]][\x20\x09-\x0D]*$')
            OR marks >= 3 AND marks > 0.1::DOUBLE * length(line) THEN 'punctuation'
    END AS failed FROM measured
), cleaned AS (
    SELECT doc_id, count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
        count(*) FILTER (failed = 'punctuation') AS n_punctuation_lines,
        count(*) FILTER (failed = 'navigation') AS n_navigation_lines,
        count(*) FILTER (failed = 'boilerplate') AS n_boilerplate_lines,
        coalesce(sum(length(line)) FILTER (failed IS NOT NULL) / sum(length(line)), 0) AS lost_share,
        bool_or(failed IS NULL AND line_words > 0) AS has_words
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND has_words AND lost_share <= 0.5 AS kept,
    n_punctuation_lines, n_navigation_lines, n_boilerplate_lines, lost_share
FROM worded JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
