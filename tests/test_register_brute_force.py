"""The lesson register and the assessment lessons against plain-Python versions over the same core tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from classledger.config import PROGRAMMES, UNKNOWN_PROGRAMME
from classledger.plans.model import School
from classledger.session import new_run_dir


@pytest.fixture(scope="module")
def school(spark, odd):
    return School.from_root(spark, odd, stage_dir=new_run_dir(spark, "register-test"))


def modal(values, nulls_count):
    counts = Counter(v for v in values if nulls_count or v is not None)
    if not counts:
        return None, False
    # Highest count; NULL loses ties; then the smallest code.
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0][0]
    return best, True


def test_lesson_register_matches_python(school):
    group_of = {r.schedule_id: r.group_id for r in school.timetable.collect()}
    group_name = {r.group_id: r.group_name for r in school.teaching_groups.collect()}
    members = defaultdict(list)
    for r in school.student_memberships.collect():
        members[r.group_id].append((r.student_id, r.valid_from, r.valid_to))
    programme = {r.student_id: r.programme_code for r in school.students.collect()}
    events = defaultdict(list)
    for r in school.attendance_events.collect():
        events[r.lesson_id].append(r.status_code)
    staff = {r.staff_id: (r.staff_name, r.email) for r in school.staff.collect()}
    teachers = defaultdict(list)
    for r in school.lesson_staff.collect():
        if r.staff_id in staff:
            teachers[r.lesson_id].append((not r.is_primary, r.staff_id))
    want = {}
    for l in school.lessons.collect():
        g = group_of.get(l.schedule_id)
        if g is None or g not in group_name:
            continue
        here = [s for s, f, t in members[g] if f <= l.lesson_date and (t is None or l.lesson_date <= t)]
        prog, found = modal([programme[s] for s in here if s in programme], nulls_count=False)
        if not found or prog not in PROGRAMMES:
            continue
        t = min(teachers[l.lesson_id]) if teachers[l.lesson_id] else None
        sid = t[1] if t else None
        name, email = staff[sid] if t else (None, None)
        ev = events[l.lesson_id]
        want[l.lesson_id] = (l.lesson_date, prog, PROGRAMMES[prog], group_name[g], l.lesson_start, l.lesson_finish,
                             sid, name, email, sum(1 for s in ev if s == 0), len(here), len(ev))
    got = {r.lesson_id: (r.report_date, r.programme_code, r.programme_name, r.group_name, r.lesson_start,
                         r.lesson_finish, r.staff_id, r.staff_name, r.staff_email, r.cnt_unmarked,
                         r.students_expected, r.events_total) for r in school.lesson_register.collect()}
    assert len(want) > 0
    assert got == want


def test_assessment_lessons_match_python(school):
    zone = ZoneInfo("Europe/Podgorica")
    group_name = {r.group_id: r.group_name for r in school.teaching_groups.collect()}
    programme = {r.student_id: r.programme_code for r in school.students.collect()}
    staff = {r.staff_id: (r.staff_name, r.email) for r in school.staff.collect()}
    assigned, members = defaultdict(list), defaultdict(list)
    for r in school.staff_assignments.collect():
        assigned[r.group_id].append((r.staff_id, r.valid_from, r.valid_to))
    for r in school.student_memberships.collect():
        members[r.group_id].append((r.student_id, r.valid_from, r.valid_to))
    group_of = {r.schedule_id: r.group_id for r in school.timetable.collect()}
    lesson_at = {r.lesson_id: (group_of.get(r.schedule_id), r.lesson_date) for r in school.lessons.collect()}
    taught = {(lesson_at[r.lesson_id][0], lesson_at[r.lesson_id][1], r.staff_id)
              for r in school.lesson_staff.collect() if r.lesson_id in lesson_at}
    units = defaultdict(list)
    for m in school.current_marks.collect():
        if m.group_id is None or m.created_at_src is None or m.group_id not in group_name:
            continue
        day = m.created_at_src.replace(tzinfo=dt.timezone.utc).astimezone(zone).date()
        units[(day, m.group_id, m.lesson_date)].append(m)
    want, by_marks = {}, 0
    for (day, g, d), marks in units.items():
        present = [s for s, f, t in members[g] if f <= d and (t is None or d <= t)]
        prog, _ = modal([programme[s] for s in present], nulls_count=True)
        # Members without marks decide some of these programmes.
        by_marks += prog == modal([programme[s] for s in {m.student_id for m in marks}], nulls_count=True)[0]
        code = prog if prog is not None else UNKNOWN_PROGRAMME[0]
        name = PROGRAMMES.get(prog, UNKNOWN_PROGRAMME[1]) if prog is not None else UNKNOWN_PROGRAMME[1]
        cands = sorted({s for s, f, t in assigned[g] if f <= d and (t is None or d <= t)},
                       key=lambda s: ((g, d, s) not in taught, s))
        sid = cands[0] if cands else None
        sname, email = staff.get(sid, (None, None))
        want[(day, g, d)] = (group_name[g], code, name, any(m.weight_pct is None for m in marks), email, sname)
    got = {(r.report_date, r.group_id, r.lesson_date): (r.group_name, r.programme_code, r.programme_name,
                                                         r.has_unweighted, r.staff_email, r.staff_name)
           for r in school.assessment_lessons.collect()}
    assert 0 < by_marks < len(want)
    assert got == want


def pct(n, d):
    from decimal import ROUND_HALF_UP, Decimal

    return Decimal(0).quantize(Decimal("0.1")) if not d else (Decimal(100 * n) / Decimal(d)).quantize(
        Decimal("0.1"), rounding=ROUND_HALF_UP)


def monday(d):
    return d - dt.timedelta(days=d.weekday())


def test_weekly_register_and_summary_match_python(school):
    reg = [r for r in school.lesson_register.collect() if r.report_date.weekday() <= 4]
    groups = defaultdict(list)
    for r in reg:
        groups[(monday(r.report_date), r.programme_code, r.staff_email)].append(r)
    want = {}
    for k, rows in groups.items():
        unmarked = sum(1 for r in rows if r.cnt_unmarked > 0)
        want[k] = (len(rows), unmarked, pct(unmarked, len(rows)))
    got = {(r.week_start, r.programme_code, r.staff_email): (r.lessons_total_week, r.lessons_unmarked_week,
                                                            r.percent_unmarked)
           for r in school.weekly_by_staff.collect()}
    assert got == want
    per_teacher = defaultdict(lambda: [0, 0])
    for r in reg:
        if r.staff_email is not None:
            k = (monday(r.report_date), r.staff_email)
            per_teacher[k][0] += 1
            per_teacher[k][1] += int(r.cnt_unmarked > 0 or r.events_total < r.students_expected)
    got = {(r.week_start, r.staff_email): (r.lessons_total_week, r.lessons_bad_week, r.lessons_registered_week)
           for r in school.week_summary.collect()}
    assert got == {k: (t, b, t - b) for k, (t, b) in per_teacher.items()}


def test_coordinator_reports_match_python(school):
    from classledger.plans import reports as rep

    coordinated = {r.programme_code for r in school.active_roles.collect() if r.role == "coordinator"}
    reg = school.lesson_register.collect()
    lo, hi = min(r.report_date for r in reg), max(r.report_date for r in reg)
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    want = {}
    for day in (d for d in days if d.weekday() <= 4):
        for p in coordinated:
            rows = [r for r in reg if r.report_date == day and r.programme_code == p]
            bad = [r for r in rows if r.cnt_unmarked > 0 or r.events_total < r.students_expected]

            def item(r):
                span = "" if r.lesson_start is None or r.lesson_finish is None else \
                    f"{r.lesson_start[:5]}-{r.lesson_finish[:5]}"
                return (r.staff_name or "", span, r.group_name or "")
            detail = [" | ".join(t) for t in sorted(item(r) for r in bad)]
            want[(day, p)] = (len(rows), len(rows) - len(bad), len(bad), pct(len(bad), len(rows)), detail)
    got = {(r.report_day, r.programme_code): (r.lessons_all, r.lessons_registered, r.lessons_unregistered,
                                              r.percent_unregistered, list(r.detail))
           for r in rep.coordinator_daily_attendance(school.lesson_register, school.active_roles).collect()}
    assert got == want
    weekly = defaultdict(list)
    for r in school.weekly_by_staff.collect():
        if r.programme_code in coordinated:
            weekly[(r.week_start, r.programme_code)].append(r)
    want = {}
    for k, rows in weekly.items():
        total = sum(r.lessons_total_week for r in rows)
        unmarked = sum(r.lessons_unmarked_week for r in rows)
        listed = sorted((r for r in rows if r.lessons_unmarked_week > 0),
                        key=lambda r: (-r.percent_unmarked, r.staff_name or ""))
        want[k] = (total, unmarked, pct(unmarked, total),
                   [f"{r.staff_name or ''} | {r.lessons_unmarked_week} | {r.lessons_total_week} | {r.percent_unmarked}"
                    for r in listed])
    got = {(r.week_start, r.programme_code): (r.lessons_total, r.lessons_unmarked, r.percent_unmarked, list(r.teachers))
           for r in rep.coordinator_weekly_attendance(school.weekly_by_staff, school.active_roles).collect()}
    assert got == want


def test_coordinator_assessment_matches_python(school):
    from classledger.plans import reports as rep

    coordinated = {r.programme_code for r in school.active_roles.collect() if r.role == "coordinator"}
    rows = school.assessment_lessons.collect()
    latest_day = defaultdict(lambda: dt.date.min)
    for r in rows:
        latest_day[(r.group_id, r.lesson_date)] = max(latest_day[(r.group_id, r.lesson_date)], r.report_date)
    latest = [r for r in rows if r.report_date == latest_day[(r.group_id, r.lesson_date)]]
    days = sorted({r.report_date for r in latest})
    windows = [(days[len(days) // 2], days[len(days) // 2]), (dt.date(2025, 9, 1), days[-1]),
               (dt.date(2025, 9, 1), days[len(days) // 3])]
    want = {}
    for lo, hi in windows:
        for p in coordinated:
            inside = [r for r in latest if lo <= r.report_date <= hi and r.programme_code == p]
            unw = [r for r in inside if r.has_unweighted]
            if not unw:
                continue
            detail = [f"{a} | {b} | {c}" for a, b, c in sorted(
                (r.staff_name or "", r.lesson_date.isoformat(), r.group_name or "") for r in unw)]
            want[(lo, hi, p)] = (len(inside), len(unw), len(inside) - len(unw), detail)
    got = {(r.d_from, r.d_to, r.programme_code): (r.lessons_all, r.lessons_unweighted, r.lessons_weighted, list(r.detail))
           for r in rep.coordinator_assessment(school.assessment_lessons, school.active_roles, windows).collect()}
    assert got == want


def test_teacher_daily_digest_matches_python(school):
    from classledger.plans import register as reg
    from classledger.plans import reports as rep

    register = school.lesson_register.collect()
    unweighted = school.unweighted.collect()
    lo, hi = min(r.report_date for r in register), max(r.report_date for r in register)
    want = {}
    for day in (lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)):
        if day.weekday() > 4:
            continue
        for email in {r.staff_email for r in register if r.report_date == day and r.staff_email is not None}:
            # A lesson with no start time sorts first.
            inc = sorted(((r.lesson_start, r.group_name or "", r.lesson_finish) for r in register
                          if r.report_date == day and r.staff_email == email
                          and (r.cnt_unmarked > 0 or r.events_total < r.students_expected)),
                         key=lambda t: (t[0] is not None, t[0] or "", t[1]))
            inc = [f"{'' if s is None or f is None else s[:5] + '-' + f[:5]} | {g}" for s, g, f in inc]
            unw = sorted((u.lesson_date, u.group_name or "") for u in unweighted
                         if u.staff_email == email and dt.date(2025, 9, 1) <= u.lesson_date <= day)
            unw = [f"{d.isoformat()} | {g}" for d, g in unw]
            if inc or unw:
                want[(day, email)] = (inc, unw)
    r = school.lesson_register
    got = {(x.report_day, x.staff_email): (list(x.incomplete), list(x.unweighted))
           for x in rep.teacher_daily_digest(r, reg.incomplete_lessons(r), school.unweighted).collect()}
    assert got == want


def test_report_pages_round_trip(school):
    from classledger.plans import reports as rep

    docs, rows = school.report_docs, school.report_rows
    pages = defaultdict(list)
    for p in rep.report_pages(docs, rows, school.cfg).collect():
        pages[(p.report_key, p.report_date, p.owner)].append(p)
    assert set(pages) == {(d.report_key, d.report_date, d.owner) for d in docs.collect()}
    listed = defaultdict(list)
    for r in rows.collect():
        listed[(r.report_key, r.report_date, r.owner)].append(r)
    for doc, ps in pages.items():
        ps.sort(key=lambda p: p.page_no)
        weekly_teacher = doc[0] == "teacher_weekly_attendance"
        with_a = doc[0] in ("coordinator_weekly_attendance", "teacher_weekly_attendance")
        size, prefix = (26, "predmet_") if weekly_teacher else (30, "teacher_")
        want = [(r.label, r.a if with_a else None, r.b, r.c) for r in sorted(listed[doc], key=lambda r: r.rn)]
        assert [p.page_no for p in ps] == list(range(1, len(ps) + 1))
        assert {p.page_count for p in ps} == {max(1, -(-len(want) // size))}
        got = []
        for p in ps:
            for i in range(1, size + 1):
                label = p.slots[f"{prefix}{i}"]
                if label is not None:
                    got.append((label, p.slots.get(f"A{i}"), p.slots[f"B{i}"], p.slots[f"C{i}"]))
                else:
                    assert p.slots[f"B{i}"] is None and p.slots[f"C{i}"] is None
        assert got == want


def test_teacher_weekly_digest_matches_python(school):
    from classledger.plans import reports as rep

    register = school.lesson_register.collect()
    unweighted = school.unweighted.collect()
    detail = school.week_detail.collect()
    summary = {(r.week_start, r.staff_email): r for r in school.week_summary.collect()}
    mondays = sorted({monday(r.report_date) for r in register})
    weeks = [mondays[len(mondays) // 2], mondays[-1]]
    want = {}
    for w in weeks:
        friday = w + dt.timedelta(days=4)
        people = {r.staff_email for r in register if r.staff_email is not None and monday(r.report_date) == w}
        people |= {u.staff_email for u in unweighted
                   if u.staff_email is not None and dt.date(2025, 9, 1) <= u.lesson_date <= friday}
        for email in people:
            inc = sorted(((d.report_date, d.lesson_start, d.group_name or "", d.lesson_finish) for d in detail
                          if d.week_start == w and d.staff_email == email),
                         key=lambda t: (t[0], t[1] is not None, t[1] or "", t[2]))
            inc = [f"{d.isoformat()} | {'' if s is None or f is None else s[:5] + '-' + f[:5]} | {g}"
                   for d, s, g, f in inc]
            unw = sorted((u.lesson_date, u.group_name or "") for u in unweighted
                         if u.staff_email == email and dt.date(2025, 9, 1) <= u.lesson_date <= friday)
            unw = [f"{d.isoformat()} | {g}" for d, g in unw]
            if not inc and not unw:
                continue
            s = summary.get((w, email))
            total, bad = (s.lessons_total_week, s.lessons_bad_week) if s else (0, 0)
            want[(w, email)] = (total, bad, total - bad, inc, unw)
    got = {(r.week_start, r.staff_email): (r.lessons_total, r.lessons_bad, r.lessons_registered, list(r.incomplete),
                                           list(r.unweighted))
           for r in rep.teacher_weekly_digest(school.lesson_register, school.unweighted, school.week_detail,
                                              school.week_summary, weeks).collect()}
    assert len(want) > 0
    assert got == want


def test_reference_violations_match_python(school):
    from classledger.jobs.core import reference_violations

    def missing(child, fk, parent, pk):
        known = {getattr(r, pk) for r in parent.collect()}
        return Counter(getattr(r, fk) for r in child.collect() if getattr(r, fk) is not None and getattr(r, fk) not in known)

    checks = {
        "mark_form": missing(school.current_marks, "form_id", school.work_forms, "form_id"),
        "lesson_schedule": missing(school.lessons, "schedule_id", school.timetable, "schedule_id"),
        "schedule_replaced": missing(school.timetable, "replaced_schedule_id", school.timetable, "schedule_id"),
        "schedule_group": missing(school.timetable, "group_id", school.teaching_groups, "group_id"),
        "subject_department": missing(school.subjects, "department_id", school.departments, "department_id"),
    }
    want = {(name, value): n for name, c in checks.items() for value, n in c.items()}
    got = {(r.check_name, r.missing_value): r.child_rows for r in reference_violations(school).collect()}
    assert got == want


def test_row_violations_match_python(school):
    from classledger.jobs.core import row_violations

    want = set()
    for r in school.raw_attendance.collect():
        if r.status is not None and r.status not in (0, 1, 2, 3, 6, 7):
            want.add(("attendance_status", r.id))
    for m in school.current_marks.collect():
        if m.weight_pct is not None and not 0 <= m.weight_pct <= 100:
            want.add(("mark_weight_range", m.mark_id))
        if m.value is not None and m.value < 0:
            want.add(("mark_value_non_negative", m.mark_id))
    for l in school.lessons.collect():
        if l.day_number is not None and not 1 <= l.day_number <= 7:
            want.add(("lesson_day_number", l.lesson_id))
        if l.lesson_start is not None and l.lesson_finish is not None and not l.lesson_finish > l.lesson_start:
            want.add(("lesson_finish_after_start", l.lesson_id))
    for t in school.timetable.collect():
        if t.schedule_start is not None and t.schedule_finish is not None and t.schedule_finish < t.schedule_start:
            want.add(("schedule_dates_ordered", t.schedule_id))
    got = [(r.rule, r.row_id) for r in row_violations(school).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_unique_violations_match_python(school):
    from classledger.jobs.core import unique_violations

    def dups(rows, key):
        c = Counter(k for k in map(key, rows) if k is not None)
        return {k: n for k, n in c.items() if n > 1}

    checks = {
        "attendance_student_lesson": dups(school.attendance_events.collect(),
                                          lambda r: (r.student_id, r.lesson_id)),
        "student_email": dups(school.students.collect(), lambda r: r.email),
        "staff_external_id": dups(school.staff.collect(), lambda r: r.external_staff_id),
        "final_mark_student_group_period": dups(
            school.final_marks.collect(),
            lambda r: None if None in (r.student_id, r.group_id, r.period_id) else (r.student_id, r.group_id, r.period_id)),
        "open_director": dups(school.roles.collect(),
                              lambda r: "open" if r.role == "director" and r.valid_to is None else None),
    }
    want = {(name, n) for name, d in checks.items() for n in d.values()}
    got = {(r.check_name, r.occurrences) for r in unique_violations(school).collect()}
    assert sum(len(d) for d in checks.values()) == unique_violations(school).count()
    assert got == want


def islands(points, gap=14):
    out = set()
    by_key = defaultdict(set)
    for k, d in points:
        by_key[k].add(d)
    for k, days in by_key.items():
        days = sorted(days)
        start = prev = days[0]
        for d in days[1:]:
            if (d - prev).days > gap:
                out.add((*k, start, prev))
                start = d
            prev = d
        out.add((*k, start, prev))
    return out


def test_interval_tables_match_python(school):
    group_of = {r.schedule_id: r.group_id for r in school.timetable.collect()}
    lessons = {r.lesson_id: r for r in school.lessons.collect()}
    known = {r.student_id for r in school.students.collect()}
    points = []
    for a in school.raw_attendance.collect():
        l = lessons.get(a.lesson_id)
        if a.student_id in known and l is not None and group_of.get(l.schedule_id) is not None:
            points.append(((group_of[l.schedule_id], a.student_id), l.lesson_date))
    got = {(r.group_id, r.student_id, r.valid_from, r.valid_to) for r in school.student_memberships.collect()}
    assert got == islands(points)
    points = []
    for s in school.lesson_staff.collect():
        l = lessons.get(s.lesson_id)
        if l is not None and not l.is_replacement and group_of.get(l.schedule_id) is not None:
            points.append(((group_of[l.schedule_id], s.staff_id), l.lesson_date))
    got = {(r.group_id, r.staff_id, r.valid_from, r.valid_to) for r in school.staff_assignments.collect()}
    assert got == islands(points)


def test_attendance_events_and_lesson_staff_match_python(school):
    known_students = {r.student_id for r in school.students.collect()}
    known_lessons = {r.lesson_id for r in school.lessons.collect()}
    rows = [a for a in school.raw_attendance.collect() if a.student_id in known_students and a.lesson_id in known_lessons]
    best_pair = {}
    for a in rows:
        k = (a.student_id, a.lesson_id)
        if k not in best_pair or (a.attendance_date, a.id) > (best_pair[k].attendance_date, best_pair[k].id):
            best_pair[k] = a
    best_id = {}
    for a in best_pair.values():
        if a.id not in best_id or (a.attendance_date, a.lesson_id) > (best_id[a.id].attendance_date, best_id[a.id].lesson_id):
            best_id[a.id] = a
    want = {i: (a.student_id, a.lesson_id, a.attendance_date, a.status if a.status in (0, 1, 2, 3, 6, 7) else 0)
            for i, a in best_id.items()}
    got = {r.attendance_id: (r.student_id, r.lesson_id, r.attendance_date, r.status_code)
           for r in school.attendance_events.collect()}
    assert got == want

    by_external = defaultdict(set)
    for s in school.staff.collect():
        if s.external_staff_id is not None:
            by_external[s.external_staff_id].add(s.staff_id)
    want = set()
    for l in school.lessons_full.collect():
        for key in (l.staff_map or {}):
            if key.isascii() and key.isdigit():
                for sid in by_external.get(int(key), ()):
                    want.add((l.lesson_id, sid))
    got = [(r.lesson_id, r.staff_id) for r in school.lesson_staff.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_current_marks_match_python(school):
    from decimal import ROUND_HALF_UP, Decimal

    known = {r.student_id for r in school.students.collect()}
    group_by_name = {}
    for g in school.teaching_groups.collect():
        if g.group_name is not None:
            group_by_name[g.group_name] = min(group_by_name.get(g.group_name, g.group_id), g.group_id)
    form_weight = {f.form_id: f.weight_pct for f in school.work_forms.collect()}
    latest = {}
    for m in school.raw_marks_current.collect():
        if m.id_student in known:
            if m.id not in latest or (m.src_day, m.mark_date) > (latest[m.id].src_day, latest[m.id].mark_date):
                latest[m.id] = m

    def weight(m, form_id):
        if m.weight is not None:
            return int(min(max(m.weight.quantize(Decimal(1), rounding=ROUND_HALF_UP), 0), 100))
        return form_weight.get(form_id)

    want = {}
    for i, m in latest.items():
        digits = m.form is not None and m.form.isascii() and m.form.isdigit()
        form_id = int(m.form) if digits else None
        want[i] = (m.id_student, group_by_name.get(m.group_name), m.mark_date, form_id, weight(m, form_id))
    got = {r.mark_id: (r.student_id, r.group_id, r.lesson_date, r.form_id, r.weight_pct)
           for r in school.current_marks.collect()}
    assert got == want


def test_final_marks_match_python(school):
    from decimal import ROUND_HALF_UP, Decimal

    known = {r.student_id for r in school.students.collect()}
    subjects = school.subjects.collect()
    subject_ids = {s.subject_id for s in subjects}
    by_title = {}
    for s in subjects:
        if s.subject_title is not None:
            by_title[s.subject_title] = min(by_title.get(s.subject_title, s.subject_id), s.subject_id)
    latest = {}
    for m in school.raw_marks_final.collect():
        if m.id_student in known and (m.id not in latest or m.created_date > latest[m.id].created_date):
            latest[m.id] = m

    def period(d):
        if dt.date(2025, 9, 1) <= d <= dt.date(2025, 12, 26):
            return 1
        return 2 if dt.date(2026, 1, 12) <= d <= dt.date(2026, 6, 26) else None

    want = {}
    for i, m in latest.items():
        title = m.subject_title.strip() if m.subject_title is not None else None
        subject = m.subject_id if m.subject_id in subject_ids else by_title.get(title or None)
        value = None if m.value is None else m.value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want[i] = (m.id_student, subject, period(m.created_date), m.created_date, value)
    got = {r.final_mark_id: (r.student_id, r.subject_id, r.period_id, r.lesson_date, r.value)
           for r in school.final_marks.collect()}
    assert got == want


def test_assign_roles_matches_python(school, odd):
    import pyarrow.parquet as pq

    staff = {s.email: s.staff_id for s in school.staff.collect()}
    roles = pq.read_table(f"{odd}/staff_roles.parquet").to_pylist()
    roles.sort(key=lambda r: (r["valid_from"], r["staff_email"], r["note"] is not None, r["note"] or ""))
    taken, director, want = set(), False, set()
    for r in roles:
        sid = staff.get(r["staff_email"].strip().lower())
        if sid is None:
            continue
        role = r["role"].strip().lower()
        if role == "coordinator":
            prog = (r["programme"] or "").strip().upper()
            if prog not in PROGRAMMES or (prog, sid) in taken:
                continue
            taken.add((prog, sid))
            want.add((role, prog, sid, r["is_primary"], r["note"], r["valid_from"]))
        elif role == "director" and not director:
            director = True
            want.add((role, None, sid, r["is_primary"], r["note"], r["valid_from"]))
    got = {(r.role, r.programme_code, r.staff_id, r.is_primary, r.note, r.valid_from) for r in school.roles.collect()}
    assert got == want


def test_staff_ids_follow_email_order(school):
    raw_staff = [r for r in school.raw_staff.collect() if r.staff_name is not None]
    emails = sorted(r.staff_email for r in raw_staff)
    got = {r.email: (r.staff_id, r.external_staff_id) for r in school.staff.collect()}
    assert {e: got[e][0] for e in emails} == {e: i + 1 for i, e in enumerate(emails)}
    assert {r.staff_email: r.staff_id for r in raw_staff} == {e: ext for e, (_, ext) in got.items()}


def test_unweighted_lessons_keep_only_the_latest_entry_day(school):
    rows = school.assessment_lessons.collect()
    latest = defaultdict(lambda: dt.date.min)
    for r in rows:
        latest[(r.group_id, r.lesson_date)] = max(latest[(r.group_id, r.lesson_date)], r.report_date)
    want = {(r.group_id, r.lesson_date, r.report_date) for r in rows
            if r.report_date == latest[(r.group_id, r.lesson_date)] and r.has_unweighted}
    got = [(r.group_id, r.lesson_date, r.report_date) for r in school.unweighted.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_department_ids_follow_name_order(school):
    names = {r.department.strip() for r in school.raw_subjects.collect() if r.department and r.department.strip()}
    names |= {r.department.strip() for r in school.raw_staff_positions.collect() if r.department and r.department.strip()}
    got = {r.department_name: r.department_id for r in school.departments.collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names))}


def test_parent_ids_follow_email_order(school):
    raw_parents = school.raw_parents.collect()
    emails = sorted(r.parent_email for r in raw_parents)
    got = {r.email: (r.parent_id, r.parent_name) for r in school.parents.collect()}
    assert {e: got[e][0] for e in emails} == {e: i + 1 for i, e in enumerate(emails)}
    assert {r.parent_email: r.parent_name or "" for r in raw_parents} == {e: n for e, (_, n) in got.items()}


def test_enrolments_match_python(school):
    known = {r.student_id for r in school.students.collect()}
    classes = {r.class_code for r in school.classes.collect()}
    want = {(r.student_id, r.class_name.strip()) for r in school.raw_students.collect()
            if r.student_id in known and r.class_name is not None and r.class_name.strip() in classes}
    rows = school.enrolments.collect()
    assert {(r.student_id, r.class_code) for r in rows} == want
    assert {(r.valid_from, r.valid_to) for r in rows} <= {(dt.date(2025, 9, 1), None)}


def test_class_teachers_match_python(school):
    by_email, by_ext = {}, {}
    for s in school.staff.collect():
        by_email[s.email] = min(by_email.get(s.email, s.staff_id), s.staff_id)
        if s.external_staff_id is not None:
            by_ext[s.external_staff_id] = min(by_ext.get(s.external_staff_id, s.staff_id), s.staff_id)
    want = {}
    for c in school.raw_classes.collect():
        sid = by_email.get(c.homeroom_email.lower()) if c.homeroom_email else None
        sid = sid if sid is not None else by_ext.get(c.homeroom_staff_id)
        if sid is not None:
            want[c.title.strip()] = sid
    got = {r.class_code: r.staff_id for r in school.class_teachers.collect()}
    assert got == want


def test_student_parents_match_python(school):
    known = {r.student_id for r in school.students.collect()}
    parent_id = {r.email: r.parent_id for r in school.parents.collect()}
    want = {(r.student_id, parent_id[r.parent_email]) for r in school.raw_parent_links.collect()
            if r.student_id in known and r.parent_email in parent_id}
    got = [(r.student_id, r.parent_id) for r in school.student_parents.collect()]
    assert len(got) == len(set(got)) and set(got) == want
