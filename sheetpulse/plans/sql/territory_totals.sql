-- Per daily poll and territory, the sum of every value in that poll's series.
SELECT feed_id, poll_ts, rec_territory, CAST(sum(rec_value) AS DECIMAL(38, 6)) AS total
FROM ({daily_series}) s
GROUP BY feed_id, poll_ts, rec_territory
