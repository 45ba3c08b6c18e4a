"""Report documents and messages that are produced once, however often a job runs.

A document is first claimed in the run table, then filed, then marked as stored
with its path. A run that stops half-way leaves claims without a path, and the next
run finishes them. A message enters the outbox unless the same campaign already has
one for its recipients that did not fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.config import DEFAULT, SchoolConfig
from classledger.plans import reports as rep
from classledger.plans.refresh import months_of
from classledger.sinks import file_documents
from classledger.store import Store

RUNS, OUTBOX = "report_run", "email_queue"
KEYS = ["report_key", "report_date", "owner"]


def produce_documents(store: Store, folder: str, docs: DataFrame, rows: DataFrame, cfg: SchoolConfig = DEFAULT) -> int:
    """File the documents that are not stored yet under ``folder``; returns their number."""
    stored = store.read(RUNS).drop("part") if store.has(RUNS) else None
    due = rep.report_runs(docs, rows, stored, cfg).withColumn("generated_at", F.current_timestamp())
    claims = store.written(store.write("report_claim", due)).drop("part")
    months = months_of(claims.select("report_date"))
    if not months:
        return 0
    others = store.read(RUNS, months).drop("part").join(claims, KEYS, "left_anti") if stored is not None else claims.limit(0)

    def note(source: str, runs: DataFrame) -> None:
        store.commit(source, [store.write(RUNS, others.unionByName(runs), "report_date", months)])

    note("claimed reports", claims.withColumn("document_path", F.lit(None).cast("string")))
    pages = rep.report_pages(docs, rows, cfg).drop("owner_name").join(claims.select(*KEYS, "document_path"), KEYS)
    filed = store.written(store.write("report_filed", file_documents(pages, folder))).drop("part")
    paths = filed.select(F.col("path").alias("document_path"), F.lit(True).alias("_filed"))
    runs = claims.join(paths, "document_path", "left").withColumn("document_path", F.when(F.col("_filed"), F.col("document_path")))
    note("stored reports", runs.select(*claims.columns))
    return filed.count()


def add_messages(store: Store, messages: DataFrame) -> int:
    """Put new messages into the outbox; returns their number. Nothing is sent.

    A message whose campaign failed before is added, so a failure can be tried
    again; the same failure is noted once.
    """
    messages = store.written(store.write("message_batch", messages)).drop("part")
    months = months_of(messages.select("report_date"))
    failed = F.col("status") == "error"
    if store.has(OUTBOX):
        known = store.read(OUTBOX, months).drop("part")
        good = messages.filter(~failed).join(known.filter(~failed), ["campaign_id", "email_to"], "left_anti")
        bad = messages.filter(failed).join(known, ["campaign_id", "error_msg"], "left_anti")
        new = good.unionByName(bad.select(*good.columns))
    else:
        known, new = messages.limit(0), messages
    new = store.written(store.write("message_new", new)).drop("part")
    n = new.count()
    if n:
        store.commit("messages", [store.write(OUTBOX, known.select(*new.columns).unionByName(new), "report_date", months)])
    return n
