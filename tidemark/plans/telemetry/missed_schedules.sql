-- Tries every minute around each schedule's first few matching days.
-- uses: current_job_status
WITH triggers AS (
    SELECT service_name, s.scheduler_name, s.state, job_last_execution_at AS last_run_at,
        coalesce(nullif(s.time_zone, ''), 'UTC') AS zone, regexp_extract_all(lower(s.cron), '\S+') AS fields
    FROM (SELECT service_name, unnest(schedules) AS s FROM service_registry) JOIN current_job_status
        USING (service_name)
    WHERE s.active AND job_status IN ('succeeded', 'failed', 'cancelled')
), items AS (
    SELECT fields, field, [0, 0, 1, 1, 0][field] AS low, [59, 23, 31, 12, 7][field] AS high,
        CASE field WHEN 4 THEN ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']
                   WHEN 5 THEN ['sun', 'mon', 'tue', 'wed', 'thu', 'fri', 'sat'] END AS names,
        regexp_extract(unnest(string_split(fields[field], ',')), '^(?:(\*)|(\w+)(?:-(\w+))?)(?:/(\d+))?$',
                       ['star', 'first', 'last', 'step']) AS item
    FROM (SELECT DISTINCT fields, unnest([1, 2, 3, 4, 5]) AS field FROM triggers WHERE len(fields) = 5)
), ranges AS (
    SELECT fields, field, coalesce(try_cast(item.step AS INTEGER), 1) AS step,
        IF(item.star = '*', low, coalesce(list_position(names, item.first) - 1 + low,
            try_cast(item.first AS INTEGER))) a,
        CASE WHEN item.last != '' THEN coalesce(list_position(names, item.last) - 1 + low,
            try_cast(item.last AS INTEGER))
             WHEN item.star = '*' OR item.step != '' THEN high ELSE a END AS b,
        CASE WHEN low <= a AND a <= b AND b <= high AND step > 0 THEN generate_series(a, b, step) END AS allowed
    FROM items
), crons AS (
    SELECT fields, flatten(list([(field, IF(field = 5, n % 7, n)) FOR n IN allowed])) AS allowed
    FROM ranges GROUP BY fields HAVING bool_and(ranges.allowed IS NOT NULL)
), days AS (
    FROM (
        SELECT *, timezone('UTC', last_run_at)::DATE + unnest(range(-1, 3300))::INTEGER AS day
        FROM triggers JOIN crons USING (fields) WHERE zone IN (SELECT name FROM pg_timezone_names())
    )
    WHERE (4, month(day)) IN allowed AND IF(fields[3] != '*' AND fields[5] != '*',
        (3, day(day)) IN allowed OR (5, dayofweek(day)) IN allowed,
        (3, day(day)) IN allowed AND (5, dayofweek(day)) IN allowed)
    QUALIFY row_number() OVER (PARTITION BY service_name, scheduler_name ORDER BY day) <= 5
), minutes AS (
    SELECT *, timezone(zone, instant) AS wall
    FROM (SELECT *, to_timestamp(epoch(day) + 60 * unnest(range(-900, 2340))) AS instant FROM days)
)
SELECT service_name, scheduler_name, state, last_run_at, min(instant) AS expected_at,
    expected_at < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 60 MINUTE AS missed
FROM minutes
WHERE instant > last_run_at AND wall::DATE = day AND (2, hour(wall)) IN allowed AND (1, minute(wall)) IN allowed
GROUP BY service_name, scheduler_name, state, last_run_at
