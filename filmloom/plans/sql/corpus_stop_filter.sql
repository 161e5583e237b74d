-- uses: corpus_tokens
WITH units AS (
    SELECT index_name, field, id, element_id, sum(occurrences) AS tokens,
           sum(if(lang = 'en', occurrences, 0)) AS en, sum(if(lang = 'ru', occurrences, 0)) AS ru
    FROM corpus_tokens LEFT JOIN stop_words ON word = token GROUP BY ALL
)
SELECT index_name, field, sum(tokens)::BIGINT AS tokens,
       sum(en)::BIGINT AS dropped_en, sum(ru)::BIGINT AS dropped_ru,
       sum(tokens - en - ru)::BIGINT AS kept, count(*) FILTER (tokens = en + ru) AS emptied_units
FROM units GROUP BY ALL
