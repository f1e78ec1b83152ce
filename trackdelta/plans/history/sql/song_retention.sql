WITH observed AS (
    SELECT *, NOT EXISTS (FROM membership_log d
                          WHERE (d.account_id, d.pid, d.sid, d.change_type) = (a.account_id, a.pid, a.sid, 'DEL')
                            AND d.change_date > a.change_date AND d.change_date <= a.change_date + horizon_days) AS kept
    FROM (SELECT *, unnest([1, 7, 14, 28]) AS horizon_days FROM membership_log WHERE change_type = 'ADD') a
    WHERE change_date + horizon_days <= (SELECT max(change_date) FROM membership_log)
)
SELECT date_trunc('week', change_date)::DATE AS cohort_week, horizon_days, count(*) AS n_observed,
       count(*) FILTER (kept) AS n_retained, n_retained / n_observed AS retention
FROM observed
GROUP BY cohort_week, horizon_days
