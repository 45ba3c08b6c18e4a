-- Days not yet loaded per endpoint as of 2026-03-02, when the last load window
-- ended three or more days earlier; the timetable lists Mondays only.
WITH windows AS (
    SELECT 'attendance' AS endpoint, max(coalesce(attendance_date, "date")) AS window_to
    FROM attendance_feed GROUP BY fetch_day
    UNION ALL
    SELECT 'marks_current', max("date") FROM mark_feed GROUP BY fetch_day
    UNION ALL
    SELECT 'schedule', max(lesson_date) FROM timetable_feed GROUP BY fetch_day
), last AS (
    SELECT endpoint, max(window_to) AS last_to FROM windows WHERE window_to IS NOT NULL GROUP BY endpoint
), days AS (
    SELECT endpoint, CAST(unnest(generate_series(last_to + INTERVAL 1 DAY, DATE '2026-03-02', INTERVAL 1 DAY)) AS DATE) AS missing_day
    FROM last
    WHERE DATE '2026-03-02' - last_to >= 3
)
SELECT endpoint, missing_day FROM days
WHERE endpoint <> 'schedule' OR isodow(missing_day) = 1
