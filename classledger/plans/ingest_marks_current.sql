-- Landed current marks: each load deletes the mark dates it covers (D-2..D, or
-- D-90..D when it holds a row dated before D-2) and inserts its rows, so every
-- date holds what the latest load covering it returned. Each load keeps the
-- first row per id by item_pos (on a tie the smallest row, NULLs last).
WITH firsts AS (
    SELECT *, row_number() OVER (
               PARTITION BY fetch_day, id
               ORDER BY item_pos, period NULLS LAST, "date" NULLS LAST, subject NULLS LAST, group_name NULLS LAST,
                        id_student NULLS LAST, value NULLS LAST, created NULLS LAST, assesment NULLS LAST,
                        control NULLS LAST, flex NULLS LAST, weight NULLS LAST, form NULLS LAST, grade NULLS LAST,
                        student NULLS LAST) AS rn
    FROM mark_feed
    WHERE id IS NOT NULL
), landed AS (
    SELECT * FROM firsts WHERE rn = 1 AND "date" IS NOT NULL
), covers AS (
    SELECT fetch_day,
           CASE WHEN min("date") < fetch_day - 2 THEN fetch_day - 90 ELSE fetch_day - 2 END AS cover_from,
           fetch_day AS cover_to
    FROM mark_feed
    GROUP BY fetch_day
), alive AS (
    SELECT r.*
    FROM landed r
    WHERE NOT EXISTS (
        SELECT 1 FROM covers c
        WHERE c.fetch_day > r.fetch_day AND r."date" BETWEEN c.cover_from AND c.cover_to
    )
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, "date" ORDER BY fetch_day DESC) AS pick
    FROM alive
)
SELECT id, "date" AS mark_date, period, subject, group_name, id_student, value, created, assesment, control,
       flex, weight, form, grade, student, fetch_day AS src_day
FROM ranked
WHERE pick = 1
