-- uses: text_values
SELECT index_name, id, field, element_id, lower(written) AS token, count(*) AS occurrences
FROM (
    SELECT *, unnest(regexp_extract_all(value,
        '(?:\pL\pM*(?:[''’.]\pL\pM*)+|\p{Nd}\pM*(?:[''’.,;]\p{Nd}\pM*)+|[\pL\p{Nd}_]\pM*)+')) AS written
    FROM text_values)
GROUP BY ALL
