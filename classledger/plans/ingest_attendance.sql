-- Landed attendance: loads applied in fetch_day order with a change-aware merge.
-- Each load keeps the first row per id by item_pos (on a tie, the smallest row,
-- columns in feed order with NULLs last); the key is (id, date);
-- src_day is the first load of the last run of identical content.
WITH firsts AS (
    SELECT *, row_number() OVER (
               PARTITION BY fetch_day, id
               ORDER BY item_pos, student_id NULLS LAST, lesson_id NULLS LAST, student NULLS LAST, grade NULLS LAST,
                        attendance_date NULLS LAST, "date" NULLS LAST, status NULLS LAST, period_name NULLS LAST,
                        subject_name NULLS LAST) AS rn
    FROM attendance_feed
    WHERE id IS NOT NULL
), loads AS (
    SELECT fetch_day, id, coalesce(attendance_date, "date") AS attendance_date,
           student_id, lesson_id, student, grade, status, period_name, subject_name
    FROM firsts
    WHERE rn = 1 AND coalesce(attendance_date, "date") IS NOT NULL
), marked AS (
    SELECT *,
           to_json(struct_pack(student_id, lesson_id, student, grade, status, period_name, subject_name)) AS content,
           lag(to_json(struct_pack(student_id, lesson_id, student, grade, status, period_name, subject_name)))
               OVER (PARTITION BY id, attendance_date ORDER BY fetch_day) AS prev_content,
           row_number() OVER (PARTITION BY id, attendance_date ORDER BY fetch_day DESC) AS newest
    FROM loads
), lineage AS (
    SELECT id, attendance_date, max(fetch_day) AS src_day
    FROM marked
    WHERE prev_content IS NULL OR prev_content <> content
    GROUP BY id, attendance_date
)
SELECT m.id, m.attendance_date, m.student_id, m.lesson_id, m.student, m.grade, m.status,
       m.period_name, m.subject_name, l.src_day
FROM marked m
JOIN lineage l USING (id, attendance_date)
WHERE m.newest = 1
