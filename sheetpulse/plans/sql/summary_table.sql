-- Every distinct successful summary poll cleaned into one row per territory with six measures.
WITH polls AS (
    SELECT feed_id, poll_ts, "values" AS v
    FROM sheet_polls
    WHERE tab = 'summary' AND "values" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, poll_ts) = 1
),
body AS (
    SELECT feed_id, poll_ts, unnest(v[4:]) AS r FROM polls
),
picked AS (
    SELECT feed_id, poll_ts, r[3] AS territory,
           r[5] AS cases, r[9] AS deaths, r[14] AS recovered, r[18] AS severe, r[22] AS tested, r[25] AS active
    FROM body
)
SELECT feed_id, poll_ts, territory AS rec_territory,
       {measures}
FROM picked
WHERE territory IS NOT NULL AND NOT regexp_full_match(territory, '[\s\p{Z}]*') AND territory <> '0'
