-- Every valid rule applied to each city value.
WITH r AS (
    SELECT rule_id, char_class, action, list_transform(list_filter(string_split(action, ' '), lambda w: w <> ''), lambda w: upper(w)) AS words
    FROM clean_rules
),
valid AS (
    SELECT rule_id, words,
           CASE WHEN char_class LIKE ':%:' THEN (CASE lower(char_class)
                WHEN ':print:' THEN '\x20-\x7E' WHEN ':alnum:' THEN 'a-zA-Z0-9' WHEN ':alpha:' THEN 'a-zA-Z'
                WHEN ':upper:' THEN 'A-Z' WHEN ':lower:' THEN 'a-z'
                WHEN ':punct:' THEN '\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E'
                WHEN ':ascii:' THEN '\x00-\x7F' WHEN ':cntrl:' THEN '\x00-\x1F\x7F' WHEN ':blank:' THEN '\x09\x20'
                WHEN ':graph:' THEN '\x21-\x7E' WHEN ':space:' THEN '\x09-\x0D\x20' WHEN ':word:' THEN 'a-zA-Z0-9_'
                WHEN ':xdigits:' THEN 'a-fA-F0-9' END)
                ELSE array_to_string(list_transform(string_split(char_class, ''), lambda ch: '\x{' || printf('%X', unicode(ch)) || '}'), '')
           END AS body
    FROM r
    WHERE char_class IS NOT NULL AND action IS NOT NULL
      AND NOT (char_class LIKE ':%:' AND lower(char_class) NOT IN (':print:', ':alnum:', ':alpha:', ':upper:', ':lower:', ':punct:', ':ascii:', ':cntrl:', ':blank:', ':graph:', ':space:', ':word:', ':xdigits:'))
      AND len(list_filter(words, lambda w: w NOT IN ('KEEP', 'DELETE', 'STRIP', 'LTRIM', 'RTRIM', 'UPPER', 'LOWER'))) = 0
),
filtered AS (
    SELECT a.addr_id, a.updated_at, v.rule_id, v.words,
           regexp_replace(a.city, CASE WHEN list_contains(v.words, 'DELETE') THEN '[' || v.body || ']' ELSE '[^' || v.body || ']' END, '', 'g') AS c
    FROM contact_address a, valid v
),
trimmed AS (
    SELECT addr_id, updated_at, rule_id, words,
           CASE WHEN list_contains(words, 'STRIP') THEN trim(c, ' ') WHEN list_contains(words, 'LTRIM') THEN ltrim(c, ' ')
                WHEN list_contains(words, 'RTRIM') THEN rtrim(c, ' ') ELSE c END AS c
    FROM filtered
)
SELECT addr_id, updated_at, rule_id,
       CASE WHEN list_contains(words, 'UPPER') THEN upper(c) WHEN list_contains(words, 'LOWER') THEN lower(c) ELSE c END AS city
FROM trimmed
