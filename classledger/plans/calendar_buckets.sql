-- Calendar of every lesson date: week bounds, month and school-year start,
-- academic period and the days its daily and weekly reports are produced.
WITH d AS (
    SELECT DISTINCT lesson_date FROM timetable_feed WHERE lesson_date IS NOT NULL
)
SELECT lesson_date,
       CAST(date_trunc('week', lesson_date) AS DATE) AS week_monday,
       CAST(date_trunc('week', lesson_date) + INTERVAL 4 DAY AS DATE) AS week_friday,
       CAST(date_trunc('week', lesson_date) + INTERVAL 6 DAY AS DATE) AS week_sunday,
       CAST(date_trunc('month', lesson_date) AS DATE) AS month_start,
       CASE WHEN lesson_date >= make_date(year(lesson_date), 9, 1) THEN make_date(year(lesson_date), 9, 1)
            ELSE make_date(year(lesson_date) - 1, 9, 1) END AS school_year_start,
       CASE WHEN lesson_date BETWEEN DATE '2025-09-01' AND DATE '2025-12-26' THEN 1
            WHEN lesson_date BETWEEN DATE '2026-01-12' AND DATE '2026-06-26' THEN 2 END::BIGINT AS period_id,
       CASE WHEN isodow(lesson_date + INTERVAL 1 DAY) BETWEEN 2 AND 6
            THEN CAST(lesson_date + INTERVAL 1 DAY AS DATE) END AS daily_report_on,
       CAST(date_trunc('week', lesson_date) + INTERVAL 7 DAY AS DATE) AS weekly_report_on
FROM d
