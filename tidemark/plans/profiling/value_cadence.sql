-- uses: segment_sightings
WITH days AS (
    SELECT DISTINCT database_name, table_name, variable, segment_value, timezone('UTC', event_time)::DATE AS day
    FROM segment_sightings WHERE day >= '2023-08-04'
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY database_name, table_name, variable, segment_value ORDER BY day) AS gap
    FROM days
)
SELECT database_name, table_name, variable, segment_value, count(gap) AS gap_count,
    median(gap::DOUBLE) AS median_gap_days,
    round(least(greatest(median_gap_days / 7, 0.14), 8), 3) AS cadence_weeks
FROM gaps GROUP BY database_name, table_name, variable, segment_value HAVING gap_count >= 3
