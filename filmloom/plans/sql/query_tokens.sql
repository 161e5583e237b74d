SELECT query_text, lower(unnest(regexp_extract_all(query_text,
    '(?:\pL\pM*(?:[''’.]\pL\pM*)+|\p{Nd}\pM*(?:[''’.,;]\p{Nd}\pM*)+|[\pL\p{Nd}_]\pM*)+'))) AS token
FROM (SELECT query_text FROM search_requests
      UNION SELECT unnest(must).query_text FROM search_requests)
