WITH renames AS (
    SELECT 'playlist' AS log_name, account_id, change_date, pid AS id, old_name, new_name
    FROM playlist_log WHERE change_type = 'CHG' AND old_name <> new_name
    UNION ALL
    SELECT 'song', account_id, change_date, sid, old_name, new_name
    FROM song_log WHERE change_type = 'CHG' AND old_name <> new_name
), cleaned AS (
    SELECT *, [trim(regexp_replace(n, '[ \t\n\r\x{00A0}\x{3000}]+', ' ', 'g'), ' ')
               FOR n IN [old_name, new_name]] AS spaced
    FROM renames
), folded AS (
    SELECT *, [nfc_normalize(n) FOR n IN spaced] AS normal, [lower(nfc_normalize(n)) FOR n IN spaced] AS small
    FROM cleaned
)
SELECT log_name, account_id, change_date, id, old_name, new_name,
       CASE WHEN spaced[1] = spaced[2] THEN 'spacing' WHEN normal[1] = normal[2] THEN 'unicode_form'
            WHEN small[1] = small[2] THEN 'case'
            WHEN small[1] <> '' AND starts_with(small[2], small[1]) THEN 'extended'
            WHEN small[2] <> '' AND starts_with(small[1], small[2]) THEN 'shortened'
            ELSE 'other' END AS rename_kind
FROM folded
