"""Grade book, absences, rosters kept between snapshots, pending reports and the daily teacher mail, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from classledger.jobs.operations import load_people
from classledger.jobs.reports import school_days
from classledger.plans import reports as rep
from classledger.plans import rosters, students
from classledger.plans.model import School
from classledger.session import new_run_dir


@pytest.fixture(scope="module")
def school(spark, odd):
    return School.from_root(spark, odd, stage_dir=new_run_dir(spark, "follow-up-test"))


def test_grade_book(school):
    current, final = defaultdict(list), defaultdict(list)
    for source, found in ((school.current_marks, current), (school.final_marks, final)):
        for r in source.collect():
            if r.group_id is not None and r.period_id is not None:
                found[r.student_id, r.group_id, r.period_id, r.assessment_scheme].append(r)
    got = students.grade_book(school.current_marks, school.final_marks).collect()
    assert len(got) == len(current.keys() | final.keys()) > 0
    for r in got:
        key = (r.student_id, r.group_id, r.period_id, r.assessment_scheme)
        marks = current[key]
        both = [(float(m.value), m.weight_pct) for m in marks if m.value is not None and m.weight_pct is not None]
        weight = sum(w for _, w in both)
        finals = [float(m.value) for m in final[key] if m.value is not None]
        assert (r.marks, r.unweighted) == (len(marks), sum(m.weight_pct is None for m in marks))
        assert r.weighted_mean == (pytest.approx(sum(v * w for v, w in both) / weight) if weight else None)
        assert r.final_mean == (pytest.approx(sum(finals) / len(finals)) if finals else None)


def test_homeroom_absences(school):
    room = {r.student_id: r.class_code for r in school.enrolments.collect()}
    address = {r.staff_id: r.email for r in school.staff.collect()}
    teacher = {r.class_code: address[r.staff_id] for r in school.class_teachers.collect()}
    parent = {r.parent_id: r.email for r in school.parents.collect()}
    contacts = defaultdict(set)
    for r in school.student_parents.collect():
        contacts[r.student_id].add(parent[r.parent_id])
    missed = defaultdict(list)
    for r in school.attendance_events.filter("status_code = 7").collect():
        if r.student_id in room:
            monday = r.attendance_date - dt.timedelta(days=r.attendance_date.weekday())
            missed[monday, room[r.student_id], r.student_id].append(r.attendance_date)
    codes = sorted({k[1] for k in missed})
    # Invented address.
    given = {codes[0]: " Homeroom@School.Example ", codes[-1]: "  "} if len(codes) > 1 else {codes[0]: " Homeroom@School.Example "}
    teacher_now = teacher | {codes[0]: "homeroom@school.example"}
    got = students.homeroom_absences(school.attendance_events, school.students, school.enrolments, school.class_teachers,
                                     school.staff, school.student_parents, school.parents, given).collect()
    assert {(r.week_start, r.class_code, r.student_id): (r.absent_lessons, r.absent_days, r.homeroom_email, r.parent_emails)
            for r in got} == {k: (len(d), sorted(set(d)), teacher_now.get(k[1]), sorted(contacts[k[2]])) for k, d in missed.items()}
    assert len(got) == len(missed)


def test_people_keep_their_ids_over_snapshots(spark, data_dir):
    feeds = School.from_root(spark, f"{data_dir}/sf0.001").feeds
    run = new_run_dir(spark, "people-test")
    later = feeds.table("later_sheet_rows")
    first = load_people(spark, feeds.sheets, "2026-03-02", f"{run}/first")
    second = load_people(spark, later, "2026-04-01", f"{run}/second", first)
    again = load_people(spark, later, "2026-04-01", f"{run}/again", second)
    alone = rosters.read_people(later, "2026-04-01")
    changes = {(r.kind, r.person_key): r for r in rosters.people_changes(
        first, second, rosters.snapshot_keys(later, "2026-04-01")).collect()}
    assert {r.change for r in changes.values()} >= {"new", "kept", "same"}
    for kind, key in rosters.PERSON_KEYS.items():
        old, new, single = ({r[key]: r.asDict() for r in people[kind].collect()} for people in (first, second, alone))
        assert sorted(map(str, again[kind].collect())) == sorted(map(str, second[kind].collect()))
        assert new.keys() == old.keys() | single.keys()
        ids = [r[f"{kind}_id"] for r in new.values()]
        assert len(set(ids)) == len(ids)
        if kind != "student":
            added = sorted(new.keys() - old.keys())
            assert [new[k][f"{kind}_id"] for k in added] == list(range(len(old) + 1, len(new) + 1))
        for k, row in new.items():
            want = dict(old[k] if k in old and (kind == "parent" or k not in single) else single[k])
            if kind == "staff" and want["external_staff_id"] is None and k in old:
                want["external_staff_id"] = old[k]["external_staff_id"]
            if k in old:
                want[f"{kind}_id"] = old[k][f"{kind}_id"]
            else:
                want[f"{kind}_id"] = row[f"{kind}_id"]
            assert row == want
            change = "new" if k not in old else "kept" if k not in single else "same" if row == old[k] else "changed"
            assert changes[kind, str(k)].change == change


def test_pending_reports(school):
    days = school_days(dt.date(2025, 9, 1), dt.date(2026, 2, 27))
    start = school.cfg.year_start
    progs = {r.programme_code for r in school.active_roles.filter("role = 'coordinator'").collect()}
    unweighted = school.unweighted.collect()
    detail = {(r.week_end, r.staff_email) for r in school.week_detail.collect()}
    due = set()
    for day in days:
        due |= {("coordinator_daily_attendance", day, p) for p in progs}
        due |= {("coordinator_daily_assessment", day, r.programme_code) for r in unweighted
                if r.report_date == day and r.programme_code in progs}
        if day.weekday() == 4:
            due |= {("coordinator_weekly_attendance", day, p) for p in progs}
            due |= {("coordinator_weekly_assessment", day, r.programme_code) for r in unweighted
                    if start <= r.report_date <= day and r.programme_code in progs}
            due |= {("teacher_weekly_attendance", day, e) for d, e in detail if d == day}
            due |= {("teacher_weekly_assessment", day, r.staff_email) for r in unweighted
                    if r.staff_email is not None and start <= r.lesson_date <= day}
    runs = defaultdict(set)
    stored = school.feeds.table("stored_runs")
    done = set()
    for r in stored.collect():
        runs[r.report_key, r.report_date, r.owner].add(r.generated_at)
        if r.document_path is not None:
            done.add((r.report_key, r.report_date, r.owner))
    got = rep.pending_reports(days, school.active_roles, school.unweighted, school.week_detail, stored, school.cfg).collect()
    assert {tuple(r)[:3]: r.failed_runs for r in got} == {k: len(runs[k]) for k in due - done}
    assert len(got) == len(due - done) > 0


def test_daily_teacher_mail(spark):
    # Invented teachers and groups.
    day = dt.date(2026, 2, 27)
    digest = spark.createDataFrame(
        [(day, "a@s.example", ["08:00-08:45 | 5 <A>"], []), (day, "b@s.example", [], ["2026-02-02 | B & C"])],
        "report_day date, staff_email string, incomplete array<string>, unweighted array<string>")
    staff = spark.createDataFrame([("a@s.example", "Petrova <Ana>"), ("b@s.example", "Bo")], "email string, staff_name string")
    active = spark.createDataFrame([("director", "head@s.example")], "role string, staff_email string")
    a, b = sorted(rep.teacher_daily_mail(digest, staff, active).collect(), key=lambda r: r.staff_email)
    assert (a.send_to, a.first_name, b.send_to, b.first_name) == ("a@s.example", "<Ana>", "b@s.example", "Bo")
    assert "Dear &lt;Ana&gt;," in a.body and "<li>08:00-08:45 | 5 &lt;A&gt;</li>" in a.body
    assert "All marks have an assessment type." in a.body and "All attendance registers are complete." in b.body
    assert "<li>2026-02-02 | B &amp; C</li>" in b.body
    redirected = rep.teacher_daily_mail(digest, staff, active, redirect=True)
    assert {r.send_to for r in redirected.collect()} == {"head@s.example"}
    out = rep.teacher_mail_outbox(redirected, "reports@school.example").collect()
    assert {(r.owner, r.email_to, r.status) for r in out} == {
        ("a@s.example", "head@s.example", "pending"), ("b@s.example", "head@s.example", "pending")}
    with pytest.raises(ValueError, match="director"):
        rep.teacher_daily_mail(digest, staff, active.filter(F.lit(False)), redirect=True)
