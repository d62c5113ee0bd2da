-- Per alerted key, the latest alert time and the largest non-null alerted value.
SELECT feed_id, rec_dt, rec_territory, max(ts) AS last_ts, max(rec_value) AS max_value
FROM alert_log
GROUP BY feed_id, rec_dt, rec_territory
