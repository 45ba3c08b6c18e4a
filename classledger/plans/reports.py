"""Coordinator and teacher reports for all recipients in one plan.

Every report is built for every owner (programme or teacher) and report date
at once from the register and assessment datasets; nothing is looped over on
the driver. Detail lists carry their sort key next to each item so their
order is exact, and pages are cut from numbered rows so no document is ever
gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.functions.dates import hhmm_span, is_school_day, week_monday
from classledger.functions.text import first_name, safe_file_name
from classledger.functions.values import percent
from classledger.operators.aggregates import ordered_list
from classledger.plans.register import full_rule, latest_assessment
from classledger.sources.tables import literal_table


def _scalar(df: DataFrame):
    """The value of a one-row, one-column aggregate, read on the driver and used as a literal."""
    row = df.first()
    return None if row is None else row[0]


def _strings(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _days(d) -> list:
    if d is None:
        return None
    if isinstance(d, (str, dt.date)):
        d = [d]
    return [dt.date.fromisoformat(x) if isinstance(x, str) else x for x in d]


# ---------------------------------------------------------------- roles and recipients

def active_roles(roles: DataFrame, staff: DataFrame, programmes: DataFrame) -> DataFrame:
    r = roles.filter(F.col("valid_to").isNull()).join(
        staff.select("staff_id", "staff_name", F.col("email").alias("staff_email")), "staff_id")
    return r.join(programmes, "programme_code", "left").select(
        "role", "programme_code",
        F.when(F.col("role") == "coordinator", F.col("programme_name")).alias("programme_name"),
        "staff_email", "staff_name", "is_primary",
    )


def director_email(active: DataFrame) -> str:
    """The open director's address, to which reports can be redirected."""
    found = active.filter((F.col("role") == "director") & F.col("staff_email").isNotNull()).agg(F.min("staff_email")).first()[0]
    if found is None:
        raise ValueError("cannot redirect reports: no director is appointed")
    return found


def coordinator_programmes(active: DataFrame) -> DataFrame:
    return active.filter(F.col("role") == "coordinator").select("programme_code").distinct()


def programme_recipients(active: DataFrame) -> DataFrame:
    """Per programme: coordinator addresses (primary first, then by name), director in copy, header and greeting names."""
    coord = active.filter(F.col("role") == "coordinator")
    order = [(~F.col("is_primary")).alias("p"), F.coalesce("staff_name", F.lit("")), F.col("staff_email")]
    item = F.struct(F.col("staff_email").alias("email"), F.col("staff_name").alias("name"), F.col("is_primary").alias("primary"))
    lists = ordered_list(coord, ["programme_code"], order, item, "_c")
    # At most one director is open (assign_roles keeps the first).
    directors = sorted(r[0] for r in active.filter(F.col("role") == "director").select("staff_email").collect()
                       if r[0] is not None)
    names = F.transform("_c", lambda x: x["name"])
    first_primary = F.get(F.filter("_c", lambda x: x["primary"]), 0)["name"]
    return lists.select(
        "programme_code",
        F.transform("_c", lambda x: x["email"]).alias("to_list"),
        _strings(directors).alias("cc_list"),
        F.coalesce(first_primary, F.array_join(names, ", ")).alias("header_name"),
        first_name(F.coalesce(F.get("_c", 0)["name"], F.lit(""))).alias("greeting_name"),
    )


# ---------------------------------------------------------------- report days

def daily_report_days(register: DataFrame, as_of=None) -> DataFrame:
    """Days covered by daily reports: ``as_of - 1`` for each as-of date Tuesday to Saturday.

    Without ``as_of``, every Monday to Friday between the first and last lesson date.
    """
    days = _days(as_of)
    spark = register.sparkSession
    if days is not None:
        rows = [(d - dt.timedelta(days=1),) for d in days if 1 <= d.weekday() <= 5]
        return literal_table(spark, rows, "report_day date")
    span = register.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    d = span.select(F.explode(F.sequence("lo", "hi")).alias("report_day"))
    return d.filter(is_school_day("report_day"))


def report_weeks(register: DataFrame, week_start=None) -> DataFrame:
    """Mondays of the weeks to report; without a list, every week between the first and last lesson."""
    weeks = _days(week_start)
    if weeks is not None:
        return literal_table(register.sparkSession, [(w,) for w in weeks], "week_start date")
    span = register.agg(week_monday(F.min("report_date")).alias("lo"), week_monday(F.max("report_date")).alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week_start"))


# ---------------------------------------------------------------- coordinator daily attendance

def attendance_detail_item() -> Column:
    return F.concat_ws(" | ", F.coalesce("staff_name", F.lit("")), hhmm_span("lesson_start", "lesson_finish"),
                       F.coalesce("group_name", F.lit("")))


def attendance_detail_order() -> list:
    return [F.coalesce("staff_name", F.lit("")), hhmm_span("lesson_start", "lesson_finish"), F.coalesce("group_name", F.lit(""))]


def coordinator_daily_attendance(register: DataFrame, active: DataFrame, as_of=None) -> DataFrame:
    """Per programme with a coordinator and report day, even with no lessons: counts, percent and detail."""
    days = daily_report_days(register, as_of)
    # Programmes with a coordinator: a handful, bounded by the programme list.
    progs = sorted(r[0] for r in coordinator_programmes(active).collect() if r[0] is not None)
    base = days.select("report_day", F.explode(_strings(progs)).alias("programme_code"))
    r = register.withColumnRenamed("report_date", "report_day")
    counts = r.groupBy("report_day", "programme_code").agg(
        F.count(F.lit(1)).alias("lessons_all"), F.count_if(full_rule()).alias("lessons_unregistered"))
    detail = ordered_list(r.filter(full_rule()), ["report_day", "programme_code"], attendance_detail_order(),
                          attendance_detail_item(), "detail")
    out = base.join(counts, ["report_day", "programme_code"], "left").join(detail, ["report_day", "programme_code"], "left")
    all_ = F.coalesce("lessons_all", F.lit(0)).cast("bigint")
    unreg = F.coalesce("lessons_unregistered", F.lit(0)).cast("bigint")
    return out.select(
        "report_day", "programme_code", all_.alias("lessons_all"), (all_ - unreg).alias("lessons_registered"),
        unreg.alias("lessons_unregistered"), percent(unreg, all_).alias("percent_unregistered"),
        F.coalesce("detail", F.array().cast("array<string>")).alias("detail"),
    )


# ---------------------------------------------------------------- coordinator assessment

def _friday_on_or_after(d: Column) -> Column:
    mon = week_monday(d)
    return F.when(F.weekday(d) <= 4, F.date_add(mon, 4)).otherwise(F.date_add(mon, 11))


def assessment_windows(latest: DataFrame, windows=None, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Latest assessment rows tagged with every report window (d_from, d_to) that contains their entry day.

    With explicit ``windows`` (pairs of dates) the rows are matched to them.
    By default each row goes to its own day's daily window (Monday to Friday)
    and to every weekly window from the year start to a Friday on or after it.
    """
    if windows is not None:
        spark = latest.sparkSession
        w = literal_table(spark, [tuple(_days(p)) for p in windows], "d_from date, d_to date")
        # The window list is a handful of report runs, so it is broadcast.
        return latest.join(F.broadcast(w), F.col("report_date").between(F.col("d_from"), F.col("d_to")))
    start = F.lit(cfg.year_start)
    daily = latest.filter(is_school_day("report_date")).withColumns(
        {"d_from": F.col("report_date"), "d_to": F.col("report_date")})
    last = F.lit(_scalar(latest.agg(_friday_on_or_after(F.max("report_date"))))).cast("date")
    weekly = latest.filter(F.col("report_date") >= start).withColumn(
        "d_to", F.explode(F.sequence(_friday_on_or_after(F.col("report_date")), last, F.expr("interval 7 days")))
    ).withColumn("d_from", start)
    return daily.unionByName(weekly)


def assessment_detail_item() -> Column:
    return F.concat_ws(" | ", F.coalesce("staff_name", F.lit("")), F.date_format("lesson_date", "yyyy-MM-dd"),
                       F.coalesce("group_name", F.lit("")))


def assessment_detail_order() -> list:
    return [F.coalesce("staff_name", F.lit("")), F.col("lesson_date"), F.coalesce("group_name", F.lit(""))]


def coordinator_assessment(assessment: DataFrame, active: DataFrame, windows=None, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Per window and programme with a coordinator: assessment lessons, unweighted and weighted counts, detail."""
    latest = latest_assessment(assessment).join(coordinator_programmes(active), "programme_code", "left_semi")
    tagged = assessment_windows(latest, windows, cfg)
    keys = ["d_from", "d_to", "programme_code"]
    counts = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lessons_all"), F.count_if("has_unweighted").alias("lessons_unweighted"))
    detail = ordered_list(tagged.filter("has_unweighted"), keys, assessment_detail_order(), assessment_detail_item(), "detail")
    return counts.filter(F.col("lessons_unweighted") > 0).join(detail, keys).select(
        *keys, "lessons_all", "lessons_unweighted",
        (F.col("lessons_all") - F.col("lessons_unweighted")).alias("lessons_weighted"), "detail",
    )


# ---------------------------------------------------------------- coordinator weekly attendance

def coordinator_weekly_attendance(by_staff: DataFrame, active: DataFrame) -> DataFrame:
    r = by_staff.join(coordinator_programmes(active), "programme_code", "left_semi")
    keys = ["week_start", "programme_code"]
    sums = r.groupBy(*keys).agg(
        F.sum("lessons_total_week").alias("lessons_total"), F.sum("lessons_unmarked_week").alias("lessons_unmarked"))
    name = F.coalesce("staff_name", F.lit(""))
    item = F.concat_ws(" | ", name, F.col("lessons_unmarked_week").cast("string"),
                       F.col("lessons_total_week").cast("string"), F.col("percent_unmarked").cast("string"))
    teachers = ordered_list(r.filter(F.col("lessons_unmarked_week") > 0), keys,
                            [(-F.col("percent_unmarked")).alias("p"), name], item, "teachers")
    out = sums.join(teachers, keys, "left")
    return out.select(
        *keys, F.col("lessons_total").cast("bigint").alias("lessons_total"),
        F.col("lessons_unmarked").cast("bigint").alias("lessons_unmarked"),
        percent("lessons_unmarked", "lessons_total").alias("percent_unmarked"),
        F.coalesce("teachers", F.array().cast("array<string>")).alias("teachers"),
    )


# ---------------------------------------------------------------- teacher digests

def teacher_daily_digest(register: DataFrame, incomplete: DataFrame, unweighted: DataFrame, as_of=None,
                         cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Per teacher with a lesson on the report day: that day's incomplete lessons and unweighted lessons since the period start."""
    days = daily_report_days(register, as_of)
    teachers = register.filter(F.col("staff_email").isNotNull()).select(
        F.col("report_date").alias("report_day"), "staff_email").distinct().join(days, "report_day", "left_semi")
    inc = incomplete.filter(F.col("staff_email").isNotNull()).withColumnRenamed("report_date", "report_day")
    inc_list = ordered_list(
        inc, ["report_day", "staff_email"], [F.col("lesson_start"), F.coalesce("group_name", F.lit(""))],
        F.concat_ws(" | ", hhmm_span("lesson_start", "lesson_finish"), F.coalesce("group_name", F.lit(""))), "incomplete")
    u = unweighted.filter(F.col("staff_email").isNotNull() & (F.col("lesson_date") >= F.lit(cfg.year_start))).select(
        "staff_email", "lesson_date", "group_name")
    # Each teacher-day meets only that teacher's unweighted lessons dated up to the day.
    pairs = teachers.join(u, "staff_email").filter(F.col("lesson_date") <= F.col("report_day"))
    unw_list = ordered_list(
        pairs, ["report_day", "staff_email"], [F.col("lesson_date"), F.coalesce("group_name", F.lit(""))],
        F.concat_ws(" | ", F.date_format("lesson_date", "yyyy-MM-dd"), F.coalesce("group_name", F.lit(""))), "unweighted")
    empty = F.array().cast("array<string>")
    out = teachers.join(inc_list, ["report_day", "staff_email"], "left").join(unw_list, ["report_day", "staff_email"], "left")
    out = out.select("report_day", "staff_email", F.coalesce("incomplete", empty).alias("incomplete"),
                     F.coalesce("unweighted", empty).alias("unweighted"))
    return out.filter((F.size("incomplete") > 0) | (F.size("unweighted") > 0))


def _monday_covering(d: Column) -> Column:
    """First Monday whose Monday-to-Friday week ends on or after the date."""
    mon = week_monday(d)
    return F.when(F.weekday(d) <= 4, mon).otherwise(F.date_add(mon, 7))


def _mondays_upto(lesson_date: Column, last: Column) -> Column:
    """Mondays of the weekly reports that list a lesson, up to ``last``; none for a lesson of a later week."""
    first = _monday_covering(lesson_date)
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 7 days")))


def teacher_weekly_digest(register: DataFrame, unweighted: DataFrame, detail: DataFrame, summary: DataFrame,
                          week_start=None, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Per teacher and week: counts, incomplete lessons of the week and unweighted lessons since the period start."""
    weeks = report_weeks(register, week_start)
    taught = register.filter(F.col("staff_email").isNotNull()).select(
        week_monday("report_date").alias("week_start"), "staff_email").distinct()
    u = unweighted.filter(F.col("staff_email").isNotNull() & (F.col("lesson_date") >= F.lit(cfg.year_start))).select(
        "staff_email", "lesson_date", "group_name")
    last = F.lit(_scalar(weeks.agg(F.max("week_start")))).cast("date")
    # Each unweighted lesson belongs to every later weekly report, so it is
    # expanded over those weeks directly instead of being joined to them.
    u_weeks = u.withColumn(
        "week_start", F.explode(_mondays_upto(F.col("lesson_date"), last))
    ).join(weeks, "week_start", "left_semi")
    keys = ["week_start", "staff_email"]
    people = taught.join(weeks, "week_start", "left_semi").unionByName(u_weeks.select(*keys)).distinct()
    inc = ordered_list(
        detail, keys, [F.col("report_date"), F.col("lesson_start"), F.coalesce("group_name", F.lit(""))],
        F.concat_ws(" | ", F.date_format("report_date", "yyyy-MM-dd"), hhmm_span("lesson_start", "lesson_finish"),
                    F.coalesce("group_name", F.lit(""))), "incomplete")
    unw = ordered_list(
        u_weeks, keys, [F.col("lesson_date"), F.coalesce("group_name", F.lit(""))],
        F.concat_ws(" | ", F.date_format("lesson_date", "yyyy-MM-dd"), F.coalesce("group_name", F.lit(""))), "unweighted")
    empty = F.array().cast("array<string>")
    out = (
        people.join(summary.select(*keys, "lessons_total_week", "lessons_bad_week"), keys, "left")
        .join(inc, keys, "left").join(unw, keys, "left")
    )
    tot = F.coalesce("lessons_total_week", F.lit(0)).cast("bigint")
    bad = F.coalesce("lessons_bad_week", F.lit(0)).cast("bigint")
    out = out.select(
        *keys, tot.alias("lessons_total"), bad.alias("lessons_bad"), (tot - bad).alias("lessons_registered"),
        F.coalesce("incomplete", empty).alias("incomplete"), F.coalesce("unweighted", empty).alias("unweighted"),
    )
    return out.filter((F.size("incomplete") > 0) | (F.size("unweighted") > 0))


# ---------------------------------------------------------------- documents and pages

REPORT_KEYS = (
    "coordinator_daily_attendance", "coordinator_daily_assessment", "coordinator_weekly_attendance",
    "coordinator_weekly_assessment", "teacher_weekly_attendance", "teacher_weekly_assessment",
)


def _doc_row(df: DataFrame, key: str, date_col: Column, owner: Column, order: list, label: Column,
             a: Column | None, b: Column, c: Column) -> DataFrame:
    """Detail rows of one report kind, numbered 1.. in report order within each document (``rn``)."""
    a = a if a is not None else F.lit(None).cast("string")
    rows = df.select(
        F.lit(key).alias("report_key"), date_col.alias("report_date"), owner.alias("owner"),
        *[o.alias(f"_k{i}") for i, o in enumerate(order)],
        label.alias("label"), a.alias("a"), b.alias("b"), c.alias("c"),
    )
    w = Window.partitionBy("report_date", "owner").orderBy(*[f"_k{i}" for i in range(len(order))], "label", "a", "b", "c")
    return rows.withColumn("rn", F.row_number().over(w)).select(
        "report_key", "report_date", "owner", "rn", "label", "a", "b", "c")


def _doc(df: DataFrame, key: str, date_col: Column, owner: Column, owner_name: Column, header: Column) -> DataFrame:
    return df.select(F.lit(key).alias("report_key"), date_col.alias("report_date"), owner.alias("owner"),
                     owner_name.alias("owner_name"), header.alias("header"))


def _hdr(**kv) -> Column:
    args = []
    for k, v in kv.items():
        args += [F.lit(k), v.cast("string")]
    return F.create_map(*args)


def report_documents(register: DataFrame, by_staff: DataFrame, assessment: DataFrame, detail: DataFrame,
                     summary: DataFrame, unweighted: DataFrame, active: DataFrame, recipients: DataFrame,
                     staff: DataFrame, programmes: DataFrame, as_of=None, week_start=None,
                     cfg: SchoolConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Documents (one header per report, owner and date) and their ordered detail rows for the six reports.

    Weekly documents are dated by the Friday of their week.
    """
    names = programmes.join(recipients.select("programme_code", "header_name"), "programme_code")
    def fri(c):
        return F.date_add(F.col(c), 4)

    # coordinator daily attendance: every programme and day
    cda = coordinator_daily_attendance(register, active, as_of).join(names, "programme_code")
    docs = [_doc(cda, "coordinator_daily_attendance", F.col("report_day"), F.col("programme_code"), F.col("programme_name"),
                 _hdr(date=F.date_format("report_day", "dd/MM/yyyy"), programme=F.col("programme_name"),
                      coordinator=F.col("header_name"), lessons_all=F.col("lessons_all"),
                      lessons_registered=F.col("lessons_registered"), lessons_unregistered=F.col("lessons_unregistered"),
                      percent=F.col("percent_unregistered")))]
    reg = register.withColumnRenamed("report_date", "report_day").join(
        daily_report_days(register, as_of), "report_day", "left_semi").filter(full_rule()).join(
        coordinator_programmes(active), "programme_code", "left_semi")
    rows = [_doc_row(reg, "coordinator_daily_attendance", F.col("report_day"), F.col("programme_code"),
                     attendance_detail_order(), F.coalesce("staff_name", F.lit("")), None,
                     hhmm_span("lesson_start", "lesson_finish"), F.coalesce("group_name", F.lit("")))]
    # coordinator assessment, daily and weekly windows
    latest = latest_assessment(assessment).join(coordinator_programmes(active), "programme_code", "left_semi")
    tagged = assessment_windows(latest, None, cfg)
    days = daily_report_days(register, as_of)
    weeks = report_weeks(register, week_start)
    daily_t = tagged.filter(F.col("d_from") == F.col("d_to")).join(days.withColumnRenamed("report_day", "d_to"), "d_to", "left_semi")
    weekly_t = tagged.filter(F.col("d_from") != F.col("d_to")).join(
        weeks.select(fri("week_start").alias("d_to")), "d_to", "left_semi")
    for key, t in (("coordinator_daily_assessment", daily_t), ("coordinator_weekly_assessment", weekly_t)):
        counts = t.groupBy("d_to", "programme_code").agg(
            F.count(F.lit(1)).alias("n_all"), F.count_if("has_unweighted").alias("n_unw")).filter("n_unw > 0")
        counts = counts.join(names, "programme_code")
        docs.append(_doc(counts, key, F.col("d_to"), F.col("programme_code"), F.col("programme_name"),
                         _hdr(date=F.date_format("d_to", "dd/MM/yyyy"), programme=F.col("programme_name"),
                              coordinator=F.col("header_name"), lessons_all=F.col("n_all"),
                              lessons_unweighted=F.col("n_unw"), lessons_weighted=F.col("n_all") - F.col("n_unw"))))
        rows.append(_doc_row(t.filter("has_unweighted"), key, F.col("d_to"), F.col("programme_code"),
                             assessment_detail_order(), F.coalesce("staff_name", F.lit("")), None,
                             F.date_format("lesson_date", "yyyy-MM-dd"), F.coalesce("group_name", F.lit(""))))
    # coordinator weekly attendance
    cwa = coordinator_weekly_attendance(by_staff, active).join(weeks, "week_start", "left_semi").join(names, "programme_code")
    docs.append(_doc(cwa, "coordinator_weekly_attendance", fri("week_start"), F.col("programme_code"), F.col("programme_name"),
                     _hdr(date1=F.date_format("week_start", "dd/MM/yyyy"), date2=F.date_format(fri("week_start"), "dd/MM/yyyy"),
                          programme=F.col("programme_name"), coordinator=F.col("header_name"),
                          lessons_total=F.col("lessons_total"), lessons_unmarked=F.col("lessons_unmarked"),
                          percent=F.col("percent_unmarked"))))
    bs = by_staff.join(coordinator_programmes(active), "programme_code", "left_semi").join(
        weeks, "week_start", "left_semi").filter(F.col("lessons_unmarked_week") > 0)
    rows.append(_doc_row(bs, "coordinator_weekly_attendance", fri("week_start"), F.col("programme_code"),
                         [(-F.col("percent_unmarked")), F.coalesce("staff_name", F.lit(""))],
                         F.coalesce("staff_name", F.lit("")), F.col("lessons_total_week").cast("string"),
                         F.col("lessons_unmarked_week").cast("string"), F.col("percent_unmarked").cast("string")))
    # teacher weekly documents: one per non-empty list
    digest = teacher_weekly_digest(register, unweighted, detail, summary, week_start, cfg)
    tnames = staff.select(F.col("email").alias("staff_email"), "staff_name")
    dg = digest.join(tnames, "staff_email", "left")
    docs.append(_doc(dg.filter(F.size("incomplete") > 0), "teacher_weekly_attendance", fri("week_start"), F.col("staff_email"),
                     F.col("staff_name"),
                     _hdr(teacher=F.col("staff_name"), date1=F.date_format("week_start", "dd/MM/yyyy"),
                          date2=F.date_format(fri("week_start"), "dd/MM/yyyy"), lessons_total=F.col("lessons_total"),
                          lessons_bad=F.col("lessons_bad"), lessons_registered=F.col("lessons_registered"))))
    docs.append(_doc(dg.filter(F.size("unweighted") > 0), "teacher_weekly_assessment", fri("week_start"), F.col("staff_email"),
                     F.col("staff_name"), F.create_map().cast("map<string,string>")))
    d = detail.join(weeks, "week_start", "left_semi")
    rows.append(_doc_row(d, "teacher_weekly_attendance", fri("week_start"), F.col("staff_email"),
                         [F.col("report_date"), F.col("lesson_start"), F.coalesce("group_name", F.lit(""))],
                         F.coalesce("group_name", F.lit("")), F.col("programme_name"),
                         F.date_format("report_date", "yyyy-MM-dd"), hhmm_span("lesson_start", "lesson_finish")))
    last = F.lit(_scalar(weeks.agg(F.max("week_start")))).cast("date")
    u = unweighted.filter(F.col("staff_email").isNotNull() & (F.col("lesson_date") >= F.lit(cfg.year_start)))
    u_weeks = u.withColumn(
        "week_start", F.explode(_mondays_upto(F.col("lesson_date"), last))
    ).join(weeks, "week_start", "left_semi")
    rows.append(_doc_row(u_weeks, "teacher_weekly_assessment", fri("week_start"), F.col("staff_email"),
                         [F.col("lesson_date"), F.coalesce("group_name", F.lit(""))],
                         F.coalesce("staff_name", F.lit("")), None, F.date_format("lesson_date", "yyyy-MM-dd"),
                         F.coalesce("group_name", F.lit(""))))
    all_docs = docs[0]
    for x in docs[1:]:
        all_docs = all_docs.unionByName(x)
    all_rows = rows[0]
    for x in rows[1:]:
        all_rows = all_rows.unionByName(x)
    return all_docs, all_rows


def page_size(report_key: Column, cfg: SchoolConfig = DEFAULT) -> Column:
    return F.when(report_key == "teacher_weekly_attendance", F.lit(cfg.weekly_teacher_page_size)).otherwise(F.lit(cfg.page_size))


def report_pages(docs: DataFrame, rows: DataFrame, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Pages of placeholder maps: the header plus numbered slots; an owner with no rows gets one empty page."""
    doc_keys = ["report_key", "report_date", "owner"]
    size = page_size(F.col("report_key"), cfg)
    has_a = F.col("report_key").isin("coordinator_weekly_attendance", "teacher_weekly_attendance")
    prefix = F.when(F.col("report_key") == "teacher_weekly_attendance", F.lit("predmet_")).otherwise(F.lit("teacher_"))
    r = rows.withColumn("_rn", F.col("rn")).withColumns({
        "page_no": ((F.col("_rn") - 1) / size).cast("int") + 1,
        "_slot": ((F.col("_rn") - 1) % size + 1).cast("string"),
    })
    entries = F.array(
        F.struct(F.concat(prefix, "_slot").alias("k"), F.col("label").alias("v")),
        F.struct(F.concat(F.lit("A"), "_slot").alias("k"), F.when(has_a, F.col("a")).alias("v")),
        F.struct(F.concat(F.lit("B"), "_slot").alias("k"), F.col("b").alias("v")),
        F.struct(F.concat(F.lit("C"), "_slot").alias("k"), F.col("c").alias("v")),
    )
    filled = r.groupBy(*doc_keys, "page_no").agg(F.map_from_entries(F.flatten(F.collect_list(entries))).alias("_filled"),
                                                 F.count(F.lit(1)).alias("_n"))
    counts = filled.groupBy(*doc_keys).agg(F.max("page_no").alias("page_count"))
    pages = docs.join(filled, doc_keys, "left").join(counts, doc_keys, "left")
    pages = pages.withColumns({
        "page_no": F.coalesce("page_no", F.lit(1)),
        "page_count": F.coalesce("page_count", F.lit(1)),
        "_filled": F.coalesce("_filled", F.create_map().cast("map<string,string>")),
    })
    slot_keys = F.transform(F.sequence(F.lit(1), size), lambda i: F.array(
        F.concat(prefix, i.cast("string")),
        F.concat(F.lit("B"), i.cast("string")),
        F.concat(F.lit("C"), i.cast("string")),
    ))
    a_keys = F.transform(F.sequence(F.lit(1), size), lambda i: F.array(F.concat(F.lit("A"), i.cast("string"))))
    keys = F.flatten(F.when(has_a, F.concat(slot_keys, a_keys)).otherwise(slot_keys))
    slots = F.map_from_arrays(keys, F.transform(keys, lambda k: F.element_at(F.col("_filled"), k)))
    return pages.select(*doc_keys, F.col("page_no").cast("int").alias("page_no"),
                        F.col("page_count").cast("int").alias("page_count"),
                        F.map_concat("header", slots).alias("slots"), "owner_name")


def report_runs(docs: DataFrame, rows: DataFrame, stored: DataFrame | None = None, cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """One run record per document; those that a run in ``stored`` has a path for are not produced again."""
    doc_keys = ["report_key", "report_date", "owner"]
    n = rows.groupBy(*doc_keys).agg(F.count(F.lit(1)).alias("row_count"))
    size = page_size(F.col("report_key"), cfg)
    out = docs.join(n, doc_keys, "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("int"))
    out = out.withColumn("page_count", F.greatest(F.ceil(F.col("row_count") / size), F.lit(1)).cast("int"))
    if stored is not None:
        out = out.join(stored.filter(F.col("document_path").isNotNull()).select(*doc_keys), doc_keys, "left_anti")
    return out.select(*doc_keys, F.col("owner_name").alias("programme_name"), "page_count", "row_count",
                      document_path().alias("document_path"))


def document_path() -> Column:
    """Folder and file name of a document: ``<owner>/<MMyyyy>/<key>_<yyyy-MM-dd>.json`` with '/' replaced by '-'."""
    name = F.concat(F.col("report_key"), F.lit("_"), F.date_format("report_date", "yyyy-MM-dd"), F.lit(".json"))
    return F.concat_ws("/", safe_file_name(F.col("owner")), F.date_format("report_date", "MMyyyy"), safe_file_name(name))


# ---------------------------------------------------------------- rendering and outbox

def html_escape(c: Column) -> Column:
    s = F.replace(F.coalesce(c, F.lit("")), F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s


def fill_template(template: str, m: Column) -> Column:
    """Replace ``{{key}}`` placeholders (case-sensitive) with values of map ``m``; missing or NULL values give ''."""
    import re

    parts = re.split(r"(\{\{[^{}]+\}\})", template)
    cols = []
    for p in parts:
        if p.startswith("{{") and p.endswith("}}"):
            cols.append(F.coalesce(F.element_at(m, F.lit(p[2:-2])), F.lit("")))
        elif p:
            cols.append(F.lit(p))
    return F.concat(*cols) if cols else F.lit("")


SUBJECTS = {
    "coordinator_daily_attendance": "Attendance registers {{date}}: {{programme}}",
    "coordinator_daily_assessment": "Marks without assessment type {{date}}: {{programme}}",
    "coordinator_weekly_attendance": "Weekly attendance registers {{date1}}-{{date2}}: {{programme}}",
    "coordinator_weekly_assessment": "Marks without assessment type to {{date}}: {{programme}}",
    "teacher_weekly_attendance": "Your attendance registers {{date1}}-{{date2}}",
    "teacher_weekly_assessment": "Your marks without assessment type",
}


def render_reports(docs: DataFrame, rows: DataFrame, recipients: DataFrame) -> DataFrame:
    """Subject and HTML body of every document, for all recipients at once.

    The body greets the first coordinator (or the teacher), states the
    document's figures and lists its detail rows; an empty list gives an
    all-clear note. Names are HTML-escaped.
    """
    doc_keys = ["report_key", "report_date", "owner"]
    w_items = ordered_list(
        rows, doc_keys, [F.col("rn")],
        F.concat(F.lit("<li>"), F.concat_ws(" | ", *[html_escape(F.col(c)) for c in ("label", "a", "b", "c")]), F.lit("</li>")),
        "_items", sep="",
    )
    greet = recipients.select(F.col("programme_code").alias("owner"), "greeting_name")
    d = docs.join(w_items, doc_keys, "left").join(greet, "owner", "left")
    subject = F.lit("")
    for k, t in SUBJECTS.items():
        subject = F.when(F.col("report_key") == k, fill_template(t, F.col("header"))).otherwise(subject)
    figures = F.array_join(F.transform(
        F.array_sort(F.map_entries("header")), lambda e: F.concat(html_escape(e["key"]), F.lit(": "), html_escape(e["value"]))
    ), "<br>")
    greeting = F.coalesce(F.col("greeting_name"), F.col("owner_name"), F.lit(""))
    body = F.concat(
        F.lit("<p>Dear "), html_escape(greeting), F.lit(",</p><p>"), figures, F.lit("</p>"),
        F.when(F.col("_items").isNull() | (F.col("_items") == ""), F.lit("<p>Nothing to report: all lessons are in order.</p>"))
        .otherwise(F.concat(F.lit("<ul>"), F.col("_items"), F.lit("</ul>"))),
    )
    return d.select(*doc_keys, subject.alias("subject"), body.alias("html_body"))


def report_outbox(rendered: DataFrame, recipients: DataFrame, sender: str, redirect: str | None = None) -> DataFrame:
    """One outbox row per message; a message with no recipient is a failed row with a reason. Nothing is sent.

    Coordinator documents go to the programme's coordinators with the director
    in copy; teacher documents go to the teacher, or all to ``redirect`` when set.
    At most one non-error row exists per campaign and recipient.
    """
    rec = recipients.select(F.col("programme_code").alias("owner"), "to_list", "cc_list")
    r = rendered.join(rec, "owner", "left")
    teacher = F.col("report_key").startswith("teacher_")
    to = F.when(teacher, F.array(F.col("owner"))).otherwise(F.coalesce("to_list", F.array().cast("array<string>")))
    if redirect is not None:
        to = F.when(teacher, F.array(F.lit(redirect))).otherwise(to)
    to = F.filter(to, lambda x: x.isNotNull() & (F.trim(x) != ""))
    cc = F.when(teacher, F.array().cast("array<string>")).otherwise(F.coalesce("cc_list", F.array().cast("array<string>")))
    campaign = F.concat_ws("|", F.col("report_key"), F.date_format("report_date", "yyyy-MM-dd"), F.col("owner"))
    out = r.select(
        campaign.alias("campaign_id"), "report_key", "report_date", "owner", F.lit(sender).alias("email_from"),
        F.array_join(to, ",").alias("email_to"), cc.alias("email_cc"), "subject", "html_body",
        F.when(F.size(to) == 0, F.lit("error")).otherwise(F.lit("pending")).alias("status"),
        F.when(F.size(to) == 0, F.lit("no recipient")).alias("error_msg"),
    )
    ok = out.filter(F.col("status") != "error").dropDuplicates(["campaign_id", "email_to"])
    return ok.unionByName(out.filter(F.col("status") == "error"))


def teacher_daily_mail(digest: DataFrame, staff: DataFrame, active: DataFrame, redirect: bool = False) -> DataFrame:
    """The daily teacher report as one message per digest row; with ``redirect`` all go to the open director.

    The body greets the teacher and lists the day's incomplete lessons, then
    the lessons with unweighted marks; an empty list gives an all-clear sentence.
    """
    to = F.lit(director_email(active)) if redirect else F.col("staff_email")

    def section(title: str, items: str, all_clear: str) -> Column:
        lines = F.array_join(F.transform(items, lambda i: F.concat(F.lit("<li>"), html_escape(i), F.lit("</li>"))), "")
        return F.when(F.size(items) == 0, F.lit(f"<p>{all_clear}</p>")).otherwise(
            F.concat(F.lit(f"<p>{title}</p><ul>"), lines, F.lit("</ul>")))

    names = staff.select(F.col("email").alias("staff_email"), first_name("staff_name").alias("first_name"))
    body = F.concat(
        F.lit("<p>Dear "), html_escape(F.col("first_name")), F.lit(",</p><p>Your lessons of "),
        F.date_format("report_day", "yyyy-MM-dd"), F.lit(":</p>"),
        section("Attendance registers to complete:", "incomplete", "All attendance registers are complete."),
        section("Marks that need an assessment type:", "unweighted", "All marks have an assessment type."))
    return digest.join(names, "staff_email", "left").select(
        "report_day", "staff_email", to.alias("send_to"), "first_name", body.alias("body"))


def teacher_mail_outbox(mail: DataFrame, sender: str) -> DataFrame:
    """Outbox rows of the daily teacher messages, with the columns of :func:`report_outbox`. Nothing is sent."""
    day = F.date_format("report_day", "yyyy-MM-dd")
    return mail.select(
        F.concat_ws("|", F.lit("teacher_daily"), day, F.col("staff_email")).alias("campaign_id"),
        F.lit("teacher_daily").alias("report_key"), F.col("report_day").alias("report_date"), F.col("staff_email").alias("owner"),
        F.lit(sender).alias("email_from"), F.col("send_to").alias("email_to"), F.array().cast("array<string>").alias("email_cc"),
        F.concat(F.lit("Your lessons of "), day).alias("subject"), F.col("body").alias("html_body"),
        F.lit("pending").alias("status"), F.lit(None).cast("string").alias("error_msg"))


# ---------------------------------------------------------------- re-runs

def pending_reports(report_dates, active: DataFrame, unweighted: DataFrame, detail: DataFrame, stored: DataFrame,
                    cfg: SchoolConfig = DEFAULT) -> DataFrame:
    """Documents due on the given dates that no stored run produced, with the number of failed runs so far.

    Weekly reports are due on Fridays. The dates and the programmes with a
    coordinator are short lists, so every owner's due dates are cut from a
    literal list instead of joined.
    """
    days = sorted(set(_days(report_dates)))

    def dates(ds) -> Column:
        return F.array(*[F.lit(d) for d in ds]).cast("array<date>")

    fridays = dates([d for d in days if d.weekday() == 4])
    progs = coordinator_programmes(active).filter(F.col("programme_code").isNotNull()).select(F.col("programme_code").alias("owner"))

    def due(df: DataFrame, key: str, on: Column) -> DataFrame:
        return df.select(F.lit(key).alias("report_key"), F.explode(on).alias("report_date"), "owner")

    def since(first: str) -> Column:
        return F.filter(fridays, lambda d: d >= F.col(first))

    def one_day(df: DataFrame, key: str, col: str, listed: Column) -> DataFrame:
        return df.filter(F.array_contains(listed, F.col(col))).select(
            F.lit(key).alias("report_key"), F.col(col).alias("report_date"), "owner").distinct()

    u = unweighted.withColumnRenamed("programme_code", "owner").join(progs, "owner", "left_semi")
    first_entry = u.filter(F.col("report_date") >= F.lit(cfg.year_start)).groupBy("owner").agg(F.min("report_date").alias("first"))
    first_lesson = unweighted.filter((F.col("lesson_date") >= F.lit(cfg.year_start)) & F.col("staff_email").isNotNull()).groupBy(
        F.col("staff_email").alias("owner")).agg(F.min("lesson_date").alias("first"))
    out = (
        due(progs, "coordinator_daily_attendance", dates(days))
        .unionByName(one_day(u, "coordinator_daily_assessment", "report_date", dates(days)))
        .unionByName(due(progs, "coordinator_weekly_attendance", fridays))
        .unionByName(due(first_entry, "coordinator_weekly_assessment", since("first")))
        .unionByName(one_day(detail.withColumnRenamed("staff_email", "owner"), "teacher_weekly_attendance", "week_end", fridays))
        .unionByName(due(first_lesson, "teacher_weekly_assessment", since("first")))
    )
    keys = ["report_key", "report_date", "owner"]
    runs = stored.groupBy(*keys).agg(
        F.count_distinct("generated_at").alias("failed_runs"), F.bool_or(F.col("document_path").isNotNull()).alias("_stored"))
    return out.join(runs, keys, "left").filter(~F.coalesce("_stored", F.lit(False))).select(
        *keys, F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"))


# ---------------------------------------------------------------- calendar

def calendar_buckets(lesson_dates: DataFrame, date_col: str = "lesson_date", cfg: SchoolConfig = DEFAULT) -> DataFrame:
    from classledger.functions.dates import daily_report_on, period_id, school_year_start

    d = lesson_dates.select(F.col(date_col).alias("lesson_date")).filter(F.col("lesson_date").isNotNull()).distinct()
    mon = week_monday("lesson_date")
    return d.select(
        "lesson_date", mon.alias("week_monday"), F.date_add(mon, 4).alias("week_friday"), F.date_add(mon, 6).alias("week_sunday"),
        F.trunc("lesson_date", "month").cast("date").alias("month_start"),
        school_year_start("lesson_date", cfg.year_start.month, cfg.year_start.day).alias("school_year_start"),
        period_id("lesson_date", cfg.periods).alias("period_id"),
        daily_report_on("lesson_date").alias("daily_report_on"),
        F.date_add(mon, 7).alias("weekly_report_on"),
    )
