-- Per feed and tab: polls landed, failed, landed twice and landed late, and the polled time range.
WITH per_poll AS (
    SELECT feed_id, tab, poll_ts, count(*) AS landings, bool_or("values" IS NULL) AS failed,
           bool_or(landed_ts - poll_ts > INTERVAL 1 HOUR) AS late
    FROM sheet_polls GROUP BY feed_id, tab, poll_ts
)
SELECT feed_id, tab, count(*) AS polls, count(*) FILTER (WHERE failed) AS failed,
       CAST(sum(landings) - count(*) AS BIGINT) AS repeated, count(*) FILTER (WHERE late) AS late,
       min(poll_ts) AS first_poll_ts, max(poll_ts) AS last_poll_ts
FROM per_poll GROUP BY feed_id, tab
