SELECT change_id, id, field, lower(unnest(regexp_extract_all(value,
    '(?:\pL\pM*(?:[''’.]\pL\pM*)+|\p{Nd}\pM*(?:[''’.,;]\p{Nd}\pM*)+|[\pL\p{Nd}_]\pM*)+'))) AS token
FROM (SELECT *, unnest(['title', 'description']) AS field, unnest([title, description]) AS value
      FROM entity_changes WHERE table_name = 'film_work' AND op = 'upsert')
