from __future__ import annotations

from pyspark.sql import functions as F

from classledger.jobs.operations import build_first_core
from classledger.plans.model import School
from classledger.session import new_run_dir
from classledger.sources.tables import Feeds


def test_first_core_has_no_rows_without_their_lesson(spark, small):
    run = new_run_dir(spark, "first-core")
    school = School(Feeds(spark, small), stage_dir=f"{run}/stage")
    counts = {name: n for name, n, _ in build_first_core(spark, school, f"{run}/core")}
    lessons = spark.read.parquet(f"{run}/core/lesson")
    first = lessons.agg(F.min("lesson_date")).first()[0]
    assert 0 < counts["lesson"] < school.lessons.count()
    for name, source in (("lesson_staff", school.lesson_staff), ("attendance_event", school.attendance_events)):
        found = spark.read.parquet(f"{run}/core/{name}")
        assert found.join(lessons, "lesson_id", "left_anti").count() == 0
        kept = school.lessons.filter(F.col("lesson_date") >= F.lit(first)).select("lesson_id")
        assert counts[name] == source.join(kept, "lesson_id", "left_semi").count() > 0
