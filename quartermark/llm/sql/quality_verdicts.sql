WITH split AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS phrase
    FROM split
),
repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word
          FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
),
counts AS MATERIALIZED (
    SELECT doc_id, lang, source, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(r.n_repeat_words, 0) AS repeat_words,
           n_words < 10 OR 100 * repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeated r USING (doc_id)
),
measures AS MATERIALIZED (
    SELECT doc_id, lang, source, n_words, base_failed, unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['word_length', 'symbols', 'capitals', 'repeated_lines', 'repeated_phrases'])
               AS measure,
           unnest([0.75, 0.01, 0.05, 0.15, 0.07]::DOUBLE[]) AS min_spread,
           unnest([word_chars / n_words, n_symbols / word_chars, n_capitals / word_chars,
                   n_dup_lines / n_lines, repeat_words / n_words]) AS value
    FROM counts WHERE n_words > 0
),
quartiles AS (
    SELECT lang, source, measure, grouping(lang, source) AS level, count(*) AS size,
           quantile_disc(rounded, 0.25) AS low, quantile_disc(rounded, 0.75) AS high
    FROM (SELECT *, ceil(ln(greatest(value / 1e-6, 1)) / ln(1.02)) AS bucket,
                 if(bucket > 0, 1e-6 * pow(1.02, bucket) * 2 / 2.02, 0) AS rounded
          FROM measures WHERE NOT base_failed)
    GROUP BY measure, ROLLUP (lang, source)
),
fenced AS (
    SELECT m.*, low, high,
           3 * greatest(high - low, min_spread) * sqrt(greatest(50 / n_words, 1)) AS room
    FROM measures m JOIN quartiles q
      ON q.measure = m.measure AND (size >= 100 OR level = 3)
     AND (level = 3 OR q.lang IS NOT DISTINCT FROM m.lang)
     AND (level > 0 OR q.source IS NOT DISTINCT FROM m.source)
    WHERE NOT base_failed
    QUALIFY level = min(level) OVER (PARTITION BY doc_id, m.measure)
),
outliers AS (
    SELECT doc_id, string_agg(measure, ',' ORDER BY place) AS names FROM fenced
    WHERE value > high + room OR (measure = 'word_length' AND value < low - room)
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeat_words AS n_repeat_words,
       base_failed, NOT base_failed AND names IS NULL AS kept, coalesce(names, '') AS outliers
FROM counts LEFT JOIN outliers USING (doc_id)
