"""Absence alerts to parents as a Structured Streaming job.

A student's absence on a date is reported once, by the first load that has it;
later loads that repeat, extend or correct it change nothing. Each micro-batch
adds its alerts to the months they fall in, together with the note that the batch
is done, so a batch replayed after a failure alerts nobody twice. Loads arrive in
the order of their days, and the newest day waits until a later one arrives,
since its files may be spread over several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classledger.plans import raw
from classledger.sinks import month_of
from classledger.store import Store

ALERTS, OPEN_DAY = "absence_alerts", "absence_open_day"
KEYS = ["student_id", "absent_on"]


def absences(loads: DataFrame) -> DataFrame:
    """Each student and date that whole loads report as absent (status 7), with the first load that does."""
    return raw.attendance_plain_rows(loads).filter("status = 7 and student_id is not null").groupBy(
        "student_id", F.col("attendance_date").alias("absent_on")).agg(F.min("fetch_day").alias("alert_day"))


def with_new(alerts: DataFrame | None, absent: DataFrame, contacts: DataFrame) -> DataFrame:
    """Stored alerts and those of absences not reported before, addressed by ``contacts``."""
    fresh = absent if alerts is None else absent.join(alerts.select(*KEYS), KEYS, "left_anti")
    fresh = fresh.join(contacts, "student_id", "left").select(
        *KEYS, "alert_day", F.coalesce("parent_emails", F.array().cast("array<string>")).alias("parent_emails"))
    return fresh if alerts is None else alerts.unionByName(fresh)


def alert_batch(store: Store, batch: DataFrame, source: str, contacts: DataFrame) -> None:
    """Store the alerts of one micro-batch, unless that was done before under the same ``source``."""
    if store.applied(source):
        return
    rows = batch
    if store.has(OPEN_DAY):
        rows = rows.unionByName(store.read(OPEN_DAY).drop("part"))
    # Written before it is split, so that the batch is worked through once.
    rows = store.written(store.write("absence_batch", rows)).drop("part")
    newest = rows.agg(F.max("fetch_day")).first()[0]
    absent = store.written(store.write("absences", absences(rows.filter(F.col("fetch_day") < F.lit(newest))))).drop("part")
    months = [r[0] for r in absent.select(month_of("absent_on")).distinct().collect()]
    known = store.read(ALERTS, months).drop("part") if store.has(ALERTS) else None
    store.commit(source, [
        store.write(ALERTS, with_new(known, absent, contacts), "absent_on", months),
        store.write(OPEN_DAY, rows.filter(F.col("fetch_day") == F.lit(newest))),
    ])


def start_alert_stream(spark: SparkSession, landing: str, schema, folder: str, checkpoint: str, contacts: DataFrame,
                       max_files_per_trigger: int | None = None):
    """Start the stream over a landing folder of feed files; returns the running query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing).writeStream
        .foreachBatch(lambda df, i: alert_batch(Store(spark, folder), df, f"absence batch {i}", contacts))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def alerts_so_far(store: Store, contacts: DataFrame) -> DataFrame:
    """Every alert after the loads so far, those of the open day included."""
    return with_new(store.read(ALERTS).drop("part"), absences(store.read(OPEN_DAY).drop("part")), contacts)
