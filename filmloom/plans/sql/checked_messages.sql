WITH messages AS (
    SELECT DISTINCT seq_no, index_name, doc, if(json_valid(doc), doc, NULL)::JSON AS parsed
    FROM load_queue
), declared AS (
    SELECT index_name, unnest(paths) AS path, kind FROM (VALUES
        ('movies', 'VARCHAR', ['id', 'title', 'description', 'director[]', 'actors_names[]',
                               'writers_names[]', 'genre[].id', 'genre[].name', 'actors[].id',
                               'actors[].name', 'writers[].id', 'writers[].name']),
        ('movies', 'NUMBER', ['imdb_rating']),
        ('movies', 'ARRAY', ['director', 'actors_names', 'writers_names', 'genre', 'actors', 'writers']),
        ('movies', 'OBJECT', ['genre[]', 'actors[]', 'writers[]']),
        ('person', 'VARCHAR', ['id', 'full_name', 'films[].id', 'films[].role[]']),
        ('person', 'ARRAY', ['films', 'films[].role']),
        ('person', 'OBJECT', ['films[]']),
        ('genre', 'VARCHAR', ['id', 'name'])) AS kinds (index_name, kind, paths)
), nodes AS (
    SELECT seq_no, index_name,
           regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g')[3:] AS path,
           regexp_replace(node.path, '\[\d+\]', '[]', 'g')[3:] AS parent,
           if(node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'NUMBER', node.type) AS kind
    FROM messages, json_tree(parsed) AS node WHERE node.fullkey != '$'
), faults AS (
    SELECT seq_no,
           bool_or(d.kind IS NULL AND (n.parent = '' OR p.kind = 'OBJECT')) AS undeclared,
           bool_or(n.kind NOT IN (d.kind, 'NULL')) AS mistyped
    FROM nodes n
    LEFT JOIN declared d ON d.index_name = n.index_name AND d.path = n.path
    LEFT JOIN declared p ON p.index_name = n.index_name AND p.path = n.parent
    GROUP BY seq_no
)
SELECT seq_no, index_name, doc, parsed,
       CASE WHEN index_name NOT IN ('movies', 'person', 'genre') THEN 'unknown_index'
            WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(parsed, '$.id') IS DISTINCT FROM 'VARCHAR' OR (parsed ->> 'id') = ''
                THEN 'bad_id'
            WHEN undeclared THEN 'undeclared_field'
            WHEN mistyped THEN 'wrong_type'
            ELSE 'ok' END AS verdict,
       if(verdict IN ('unknown_index', 'malformed', 'bad_id'), NULL, parsed ->> 'id') AS doc_id
FROM messages LEFT JOIN faults USING (seq_no)
