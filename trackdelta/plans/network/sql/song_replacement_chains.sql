WITH RECURSIVE titled AS (
    SELECT *, lower(name) AS title FROM membership_log JOIN song_catalog USING (account_id, sid) WHERE name <> ''
), successors AS (
    SELECT o.sid, n.sid AS next_sid, count(*) AS n_swaps
    FROM titled o JOIN titled n USING (account_id, change_date, pid, title)
    WHERE o.change_type = 'DEL' AND NOT o.available AND n.change_type = 'ADD'
    GROUP BY o.sid, n.sid
    QUALIFY row_number() OVER (PARTITION BY o.sid ORDER BY count(*) DESC, n.sid) = 1
), walk AS (
    SELECT sid, next_sid AS reached, [sid] AS path FROM successors
    UNION ALL
    SELECT w.sid, s.next_sid, list_append(path, reached)
    FROM walk w JOIN successors s ON s.sid = reached WHERE NOT list_contains(path, reached)
)
SELECT successors.*, reached AS final_sid, len(path)::INT AS hops
FROM successors LEFT JOIN (FROM walk WHERE reached NOT IN (SELECT sid FROM successors)) USING (sid)
