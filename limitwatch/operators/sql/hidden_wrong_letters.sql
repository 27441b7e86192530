WITH known (kind, spelling) AS (
    SELECT 'code', unnest(['AE001', 'AE002', 'RE001', 'RE002'])
    UNION ALL
    SELECT 'language', unnest(['English', 'French'])
), trimmed AS (
    SELECT *,
           regexp_replace(letter_code, '^ +| +$', '', 'g') AS code,
           regexp_replace(language, '^ +| +$', '', 'g') AS tongue
    FROM letter
), respelled AS (
    -- Equal lengths in bytes rule out non-ASCII letters whose upper case is an ASCII one.
    SELECT account_number, letter_trigger_date, loaded_at,
           trimmed.letter_code AS logged_code, trimmed.language AS logged_language,
           coalesce(c.spelling, code) AS letter_code, coalesce(t.spelling, tongue) AS language
    FROM trimmed
    LEFT JOIN known c ON c.kind = 'code' AND upper(c.spelling) = upper(code)
                     AND strlen(c.spelling) = strlen(code)
    LEFT JOIN known t ON t.kind = 'language' AND upper(t.spelling) = upper(tongue)
                     AND strlen(t.spelling) = strlen(tongue)
)
SELECT account_number, letter_trigger_date, logged_code AS letter_code, logged_language AS language,
       r.letter_code[1:2] || if(r.language = 'French', '002', '001') AS right_code
FROM respelled r
WHERE (r.language = 'French' AND r.letter_code IN ('AE001', 'RE001')
       OR r.language = 'English' AND r.letter_code IN ('AE002', 'RE002'))
  AND (logged_code <> r.letter_code OR logged_language <> r.language)
