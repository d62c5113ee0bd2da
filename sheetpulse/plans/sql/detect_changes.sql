-- Rows of each feed's newest daily snapshot that deserve an alert, judged against alert_log.
WITH series AS ({daily_series}),
newest AS (SELECT feed_id, max(poll_ts) AS poll_ts FROM series_polls GROUP BY feed_id),
snapshot AS (SELECT s.* FROM series s JOIN newest n USING (feed_id, poll_ts)),
marks AS (
    SELECT feed_id, rec_dt, rec_territory, max(ts) AS last_ts, max(rec_value) AS max_value
    FROM alert_log GROUP BY feed_id, rec_dt, rec_territory
)
SELECT s.feed_id, s.poll_ts, s.rec_dt, s.rec_territory, s.rec_value
FROM snapshot s LEFT JOIN marks m USING (feed_id, rec_dt, rec_territory)
WHERE s.rec_value > 0
  AND s.rec_dt = CAST(timezone('UTC', s.poll_ts) AS DATE)
  AND (m.max_value IS NULL OR (m.max_value < s.rec_value AND m.last_ts > s.poll_ts - INTERVAL 1 HOUR))
