-- uses: corpus_tokens, query_tokens, edit_tokens
-- The analysis chain as staged rewrites. While English rules apply, Y marks a consonant y.
WITH marked AS (
    SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM (SELECT token FROM corpus_tokens UNION SELECT token FROM query_tokens
          UNION SELECT token FROM edit_tokens)
), plural AS (
    SELECT token, regexp_replace(w, '(ss|i)es$|([^s])s$', '\1\2') AS w FROM marked
), inflection AS (
    SELECT token, CASE
        WHEN w LIKE '%eed' THEN regexp_replace(w, '([aeiouy][^aeiouy].*ee)d$', '\1')
        WHEN stem = w OR NOT regexp_matches(stem, '[aeiouy]') THEN w
        WHEN regexp_matches(stem, '(at|bl|iz)$') THEN stem || 'e'
        WHEN lower(stem[-1]) = lower(stem[-2]) AND regexp_matches(stem, '[^aeiouylsz]$') THEN stem[:-2]
        WHEN regexp_matches(stem, '^[^aeiouy]+[aeiouy][^aeiouywxY]$') THEN stem || 'e'
        ELSE stem END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS stem FROM plural)
), final_y AS (
    SELECT token, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM inflection
), double_suffix AS (
    SELECT token, if(suffix != '' AND regexp_matches(stem, '[aeiouy][^aeiouy]'), stem || rules[suffix], w) AS w
    FROM (SELECT *, regexp_extract(w, '(' || array_to_string(map_keys(rules), '|') || ')$') AS suffix,
                 w[:length(w) - length(suffix)] AS stem
          FROM (SELECT *, MAP {
              'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
              'abli': 'able', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous',
              'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive',
              'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'
          } AS rules FROM final_y))
), derived_suffix AS (
    SELECT token, regexp_replace(
        w, '([aeiouy][^aeiouy].*)(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$', '\1\2\3') AS w
    FROM double_suffix
), final_suffix AS (
    SELECT token, if(regexp_matches(stem, '([aeiouy][^aeiouy].*){2}'), stem, w) AS w
    FROM (SELECT *, regexp_replace(
        w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$',
        '\1') AS stem FROM derived_suffix)
), final_e AS (
    SELECT token, if(regexp_matches(w, '^[^aeiouy]+[aeiouy][^aeiouywxY]e$'), w,
                     regexp_replace(w, '([aeiouy][^aeiouy].*)e$', '\1')) AS w
    FROM final_suffix
), english AS (
    SELECT token, regexp_replace(CASE
        WHEN length(token) <= 2 THEN token
        WHEN w LIKE '%ll' AND regexp_matches(w, '([aeiouy][^aeiouy].*){2}') THEN replace(w[:-2], 'Y', 'y')
        ELSE replace(w, 'Y', 'y') END, '[''’]s$', '') AS english
    FROM final_e
), regions AS (
    SELECT *, regexp_extract(replace(english, 'ё', 'е'), '^[^аеиоуыэюя]*[аеиоуыэюя]?') AS head,
           replace(english, 'ё', 'е')[length(head) + 1:] AS tail
    FROM english
), endings AS (
    SELECT *, regexp_replace(tail, '([ая])(?:в|вши|вшись)$|[иы](?:в|вши|вшись)$', '\1') AS no_gerund,
           regexp_replace(tail, 'с[яь]$', '') AS plain,
           regexp_replace(plain, '(?:([ая])(?:ем|нн|вш|ющ|щ)|ивш|ывш|ующ)?'
               || '(?:ее|ие|ые|ое|ими|ыми|ей|ий|ый|ой|ем|им|ым|ом|его|ого|ему|ому|их|ых|ую|юю|ая|яя|ою|ею)$',
               '\1') AS no_adjective,
           regexp_replace(plain, '([ая])(?:ла|на|ете|йте|ли|й|л|ем|н|ло|но|ет|ют|ны|ть|ешь|нно)$'
               || '|(?:ила|ыла|ена|ейте|уйте|ите|или|ыли|ей|уй|ил|ыл|им|ым|ен|ило|ыло|ено|ят|ует|уют'
               || '|ит|ыт|ены|ить|ыть|ишь|ую|ю)$', '\1') AS no_verb,
           regexp_replace(plain, '(?:а|ев|ов|ие|ье|е|иями|ями|ами|еи|ии|и|ией|ей|ой|ий|й|иям|ям|ием|ем'
               || '|ам|ом|о|у|ах|иях|ях|ы|ь|ию|ью|ю|ия|ья|я)$', '') AS no_noun
    FROM regions
), uninflected AS (
    SELECT token, english, head, regexp_replace(coalesce(
        nullif(no_gerund, tail), nullif(no_adjective, plain), nullif(no_verb, plain), no_noun
    ), 'и$', '') AS tail
    FROM endings
), underived AS (
    SELECT token, english, head, if(regexp_matches(head || tail, '([аеиоуыэюя][^аеиоуыэюя].*){2}ость?$'),
                                    regexp_replace(tail, 'ость?$', ''), tail) AS tail
    FROM uninflected
)
SELECT token, coalesce(en.lang, ru.lang) AS dropped_by,
       if(dropped_by IS NULL, head || regexp_replace(tail, '(н)н(?:ейше?)?$|ейше?$|ь$', '\1'), NULL) AS term
FROM underived
LEFT JOIN stop_words en ON en.word = token AND en.lang = 'en'
LEFT JOIN stop_words ru ON ru.word = english AND ru.lang = 'ru'
