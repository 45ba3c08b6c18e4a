"""Overview, report cards, timetable changes and clashes, cover statement and quarantine, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from classledger.plans import history, raw, staffing, students
from classledger.plans.model import School
from classledger.session import new_run_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def school(spark, data_dir, request):
    return School.from_root(spark, f"{data_dir}/{request.param}", stage_dir=new_run_dir(spark, "office-test"))


def monday(day):
    return day - dt.timedelta(days=day.weekday())


def clock(text):
    return sum(int(x) * 60 ** (2 - i) for i, x in enumerate(text.split(":"))) if text else None


def test_school_overview(school):
    people = {r.student_id: r for r in school.students.collect()}
    classes = {r.student_id: r.class_code for r in school.enrolments.collect()}
    found = defaultdict(list)
    for e in school.attendance_events.collect():
        if e.status_code != 0:
            p = people[e.student_id]
            units = {"school": "all", "programme": p.programme_code, "cohort": p.cohort, "class": classes.get(e.student_id)}
            for level, unit in units.items():
                if unit is not None:
                    found[level, str(unit), monday(e.attendance_date)].append(e)
    want, last = {}, {}
    for (level, unit, week), events in sorted(found.items()):
        absent = sum(e.status_code == 7 for e in events)
        tenths = (2000 * absent + len(events)) // (2 * len(events))
        want[week, level, unit] = (len({e.student_id for e in events}), len(events), absent, tenths, tenths - last[level, unit] if (level, unit) in last else None)
        last[level, unit] = tenths
    got = students.school_overview(school.attendance_events, school.students, school.enrolments).collect()
    assert len(got) == len(want) > 0
    assert {tuple(r[:3]): (*r[3:6], int(r.percent_absent * 10), None if r.change is None else int(r.change * 10)) for r in got} == want


def test_report_cards(school):
    titles = {r.subject_id: r.subject_title for r in school.subjects.collect()}
    classes = {r.student_id: r.class_code for r in school.enrolments.collect()}
    names = {r.staff_id: r.staff_name for r in school.staff.collect()}
    homerooms = {r.class_code: names[r.staff_id] for r in school.class_teachers.collect()}
    marks, events = defaultdict(list), defaultdict(list)
    for m in school.final_marks.collect():
        if m.period_id is not None:
            marks[m.period_id, m.student_id].append(m)
    for e in school.attendance_events.collect():
        if e.status_code != 0:
            events[e.period_id, e.student_id].append(e.status_code)
    got = students.report_cards(school.final_marks, school.subjects, school.attendance_events, school.students, school.enrolments,
                                school.class_teachers, school.staff).collect()
    assert len(got) == len(marks) > 0
    for r in got:
        key = (r.period_id, r.student_id)
        own = sorted(marks[key], key=lambda m: (titles.get(m.subject_id) is None, titles.get(m.subject_id) or "", m.final_mark_id))
        assert [tuple(m) for m in r.marks] == [
            (titles.get(m.subject_id), m.group_name_snapshot, m.final_criterion_raw, m.assessment_scheme, m.value) for m in own]
        assert (r.lessons, r.absent, r.late) == (len(events[key]), events[key].count(7), events[key].count(2) + events[key].count(6))
        assert (r.class_code, r.homeroom_name) == (classes.get(r.student_id), homerooms.get(classes.get(r.student_id)))


def test_timetable_changes(school):
    weeks = defaultdict(lambda: defaultdict(dict))
    for r in raw.timetable_plain_rows(school.feeds.timetable).collect():
        content = ((r.room or "").strip() or None, r.lesson_start, r.lesson_finish, sorted(r.staff_map))
        weeks[monday(r.lesson_date)][r.fetch_day][r.lesson_id, r.lesson_date] = content
    want = set()
    for loads in weeks.values():
        days = sorted(loads)
        for before, day in zip(days, days[1:]):
            for key in loads[before].keys() | loads[day].keys():
                old, new = loads[before].get(key), loads[day].get(key)
                if old != new:
                    want.add((day, *key, "added" if old is None else "cancelled" if new is None else "changed", str(old), str(new)))
    got = history.timetable_changes(school.feeds.timetable).collect()
    side = lambda r, s: str((r[f"{s}_room"], r[f"{s}_start"], r[f"{s}_finish"], r[f"{s}_staff"]))
    rows = [(*r[:4], "None" if r.change == "added" else side(r, "old"), "None" if r.change == "cancelled" else side(r, "new")) for r in got]
    assert len(rows) == len(want) > 0 and set(rows) == want


def test_timetable_clashes(school):
    slots = {r.schedule_id: r.group_id for r in school.timetable.collect()}
    emails = {r.staff_id: r.email for r in school.staff.collect()}
    rooms = {(r.lesson_id, r.lesson_date): (r.building_id, (r.room or "").strip()) for r in school.raw_timetable.collect()}
    teachers, members = defaultdict(set), defaultdict(list)
    for r in school.lesson_staff.collect():
        teachers[r.lesson_id].add(emails[r.staff_id])
    for r in school.student_memberships.collect():
        members[r.group_id].append(r)
    booked = defaultdict(set)
    for r in school.lessons.collect():
        start, end = clock(r.lesson_start), clock(r.lesson_finish)
        if start is None or end is None or start >= end:
            continue
        owners = {("teacher", e) for e in teachers[r.lesson_id]}
        owners |= {("student", str(m.student_id)) for m in members[slots.get(r.schedule_id)]
                   if m.valid_from <= r.lesson_date and (m.valid_to is None or r.lesson_date <= m.valid_to)}
        building, room = rooms[r.lesson_id, r.lesson_date]
        if building is not None and room:
            owners.add(("room", f"{building}/{room}"))
        for owner in owners:
            booked[owner, r.lesson_date].add((r.lesson_id, start, end))
    want = {}
    for ((kind, owner), day), lessons in booked.items():
        for i, start, end in lessons:
            others = [j for j, s, e in lessons if j != i and s < end and start < e]
            if others:
                want[kind, owner, i, day] = (len(others), min(others))
    bookings = staffing.lesson_bookings(school.lessons, school.lesson_staff, school.staff, school.timetable, school.student_memberships, school.raw_timetable)
    got = staffing.timetable_clashes(bookings).collect()
    assert len(got) == len(want) and {tuple(r[:4]): tuple(r[4:]) for r in got} == want


def test_lessons_of_one_room_are_not_all_compared(spark):
    rng = random.Random(3)
    day = dt.date(2025, 10, 1)
    # Made-up bookings: many lessons a day in one room, at few times.
    rows = [("room", "1/hall", i, day + dt.timedelta(i % 2), start, start + rng.choice([30, 60, 90])) for i in range(60) for start in [rng.randrange(0, 300, 30)]]
    rows.append(("teacher", "a@school.example", 0, day, 0, 60))
    want = {}
    for *owner, i, date, start, end in rows:
        others = [r[2] for r in rows if r[:2] == tuple(owner) and r[3] == date and r[2] != i and r[4] < end and start < r[5]]
        if others:
            want[(*owner, i, date)] = (len(others), min(others))
    found = staffing.timetable_clashes(spark.createDataFrame(rows, "kind string, owner string, lesson_id bigint, lesson_date date, starts int, ends int"))
    assert {tuple(r[:4]): tuple(r[4:]) for r in found.collect()} == want
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_cover_statement(school):
    emails = {r.staff_id: r.email for r in school.staff.collect()}
    of_lesson = defaultdict(set)
    for r in school.lesson_staff.collect():
        of_lesson[r.lesson_id].add(emails[r.staff_id])
    lessons, want = school.lessons.collect(), defaultdict(lambda: [0, 0, 0, 0])
    for c in lessons:
        if c.is_replacement:
            slot = [r for r in lessons if r.is_replacement is False and r.lesson_id in of_lesson
                    and r.schedule_id is not None and r.schedule_id == c.replaced_schedule_id]
            upto = [r for r in slot if r.lesson_date <= c.lesson_date]
            pick = max(upto, key=lambda r: (r.lesson_date, r.lesson_id), default=None) or min(slot, key=lambda r: (r.lesson_date, -r.lesson_id), default=None)
            regular, covering = of_lesson[pick.lesson_id] if pick else set(), of_lesson.get(c.lesson_id, set())
            start, end = clock(c.lesson_start), clock(c.lesson_finish)
            minutes = (end - start) // 60 if start is not None and end is not None and end > start else 0
            for at, who in ((0, covering - regular), (2, regular - covering)):
                for email in who:
                    row = want[c.lesson_date.replace(day=1), email]
                    row[at] += 1
                    row[at + 1] += minutes
    got = staffing.cover_statement(school.lessons, school.lesson_staff, school.staff).collect()
    assert len(got) == len(want) > 0 and {tuple(r[:2]): list(r[2:]) for r in got} == want
