SELECT account_id, snapshot_date, capture_id
FROM captures
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC, capture_id DESC) = 1
