WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY started_at, capture_id) AS turn
    FROM (SELECT DISTINCT capture_id, account_id, started_at, exit_code IS NOT DISTINCT FROM 0 AS ok FROM fetch_runs)
), walk AS (
    SELECT account_id, turn, ok, capture_id AS first_capture_id, capture_id AS last_capture_id,
           started_at, 1 AS launches
    FROM runs WHERE turn = 1
    UNION ALL
    SELECT r.account_id, r.turn, r.ok,
           if(w.ok OR w.launches = 5, r.capture_id, w.first_capture_id), r.capture_id,
           if(w.ok OR w.launches = 5, r.started_at, w.started_at),
           if(w.ok OR w.launches = 5, 1, w.launches + 1)
    FROM walk w JOIN runs r ON r.account_id = w.account_id AND r.turn = w.turn + 1
)
SELECT account_id, first_capture_id, last_capture_id, started_at, launches,
       CASE WHEN ok THEN 'ok' WHEN launches = 5 THEN 'gave_up' ELSE 'open' END AS status
FROM walk
QUALIFY launches = max(launches) OVER (PARTITION BY first_capture_id)
