-- Lesson fact: per lesson id the landed timetable row with the latest lesson_date
-- (first row per load by item_pos, on a tie the smallest row, NULLs last),
-- holding the content of the latest load that returned it.
WITH firsts AS (
    SELECT *, row_number() OVER (
               PARTITION BY fetch_day, lesson_id, lesson_date
               ORDER BY item_pos, schedule_id NULLS LAST, schedule_start NULLS LAST, schedule_finish NULLS LAST,
                        group_id NULLS LAST, building_id NULLS LAST, "group" NULLS LAST, subject NULLS LAST,
                        room NULLS LAST, is_replacement NULLS LAST, replaced_schedule_id NULLS LAST,
                        day_number NULLS LAST, lesson_start NULLS LAST, lesson_finish NULLS LAST,
                        staff NULLS LAST) AS rn
    FROM timetable_feed
    WHERE lesson_id IS NOT NULL AND lesson_id <> 0 AND lesson_date IS NOT NULL
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY lesson_id ORDER BY lesson_date DESC, fetch_day DESC) AS pick
    FROM firsts
    WHERE rn = 1
)
SELECT lesson_id, schedule_id, lesson_date, day_number, lesson_start, lesson_finish,
       coalesce(is_replacement = 1, false) AS is_replacement, replaced_schedule_id
FROM latest
WHERE pick = 1
