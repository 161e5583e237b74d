SELECT id, regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g') AS name
FROM person WHERE length(name) >= 6
