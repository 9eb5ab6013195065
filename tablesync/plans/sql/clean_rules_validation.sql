-- Rules of the rule table that cannot run, with the reason.
SELECT rule_id, 'null_class' AS reason FROM clean_rules WHERE char_class IS NULL
UNION ALL
SELECT rule_id, 'null_action' FROM clean_rules WHERE action IS NULL
UNION ALL
SELECT rule_id, 'unknown_class' FROM clean_rules
WHERE char_class LIKE ':%:' AND lower(char_class) NOT IN (':print:', ':alnum:', ':alpha:', ':upper:', ':lower:', ':punct:', ':ascii:', ':cntrl:', ':blank:', ':graph:', ':space:', ':word:', ':xdigits:')
UNION ALL
SELECT rule_id, 'unknown_action_word' FROM clean_rules
WHERE len(list_filter(string_split(action, ' '), lambda w: w <> '' AND upper(w) NOT IN ('KEEP', 'DELETE', 'STRIP', 'LTRIM', 'RTRIM', 'UPPER', 'LOWER'))) > 0
