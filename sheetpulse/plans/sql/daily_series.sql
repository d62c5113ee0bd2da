-- Every distinct successful daily poll cleaned into (feed_id, poll_ts, rec_dt, rec_territory, rec_value).
-- Written for DuckDB over a view named sheet_polls; an independent statement of the cleaning rules.
WITH polls AS (
    SELECT feed_id, poll_ts, "values" AS v
    FROM sheet_polls
    WHERE tab = 'daily' AND "values" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, poll_ts) = 1
),
headed AS (
    SELECT feed_id, poll_ts, v[4][2:67] AS header, v FROM polls WHERE len(v) >= 4
),
body AS (
    SELECT feed_id, poll_ts, header, unnest(v[5:]) AS r FROM headed
),
positions AS (
    SELECT feed_id, poll_ts, header, r[2:67] AS w, unnest(generate_series(2, len(header))) AS k FROM body
),
entries AS (
    SELECT feed_id, poll_ts, w[1] AS territory, header[k] AS label,
           regexp_replace(replace(replace(w[k], '+', ''), ',', ''), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t
    FROM positions
),
typed AS (
    SELECT feed_id, poll_ts, territory,
           COALESCE(
               CASE WHEN regexp_full_match(label, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(label, '%m/%d/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(label, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(label, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN CAST(try_strptime(label, '%m/%d/%y') AS DATE) END,
               CASE WHEN regexp_full_match(label, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(label, '%b %d, %Y') AS DATE) END
           ) AS rec_dt,
           COALESCE(
               CASE WHEN regexp_full_match(t, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(38, 6)) END,
               CAST(0 AS DECIMAL(38, 6))
           ) AS rec_value
    FROM entries
    WHERE territory IS NOT NULL AND territory <> ''
)
SELECT feed_id, poll_ts, rec_dt, territory AS rec_territory, rec_value
FROM typed
WHERE rec_dt IS NOT NULL
