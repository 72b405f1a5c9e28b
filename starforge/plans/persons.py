"""Person master maintenance: batched upserts, change feeds and audited merges.

Change batches apply in increasing ``batch_id``.  Within a batch exact
repeated rows count once and rows without a key are ignored; a batch
holding two different rows for one key fails as a whole and changes
nothing.  A row whose key exists overwrites all six value columns (a NULL
is stored as NULL); other rows insert.  Changed rows take the batch's
``sent_at`` as their modified date.

Because every applied row overwrites the whole row, the table after all
batches is the original master upserted with each key's row from its last
applied batch.  The jobs therefore decide every batch's fate and every
key's history with set operations in one pass, instead of rewriting the
master once per batch; the result equals applying the batches one by one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.merge import merge_full, merge_sync, merge_upsert
from starforge.session import read_table, run_dir
from starforge.sources.store import TableStore

KEY = "business_entity_id"
VALUES = ["person_type", "title", "first_name", "middle_name", "last_name", "email_promotion"]
PERSON_COLUMNS = [KEY, *VALUES, "modified_date"]
PROCEDURE = "person_audited_merge"


class BatchesFailedError(RuntimeError):
    """Some change batches failed; the others were published.  ``report`` tells which."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def batch_outcomes(changes: DataFrame) -> DataFrame:
    """Per distinct batch: whether it applies and which rows it holds.

    Returns ``(batch_id, failed)``; a batch fails when two different rows
    share a key inside it.
    """
    rows = changes.filter(F.col(KEY).isNotNull()).distinct()
    conflicts = rows.groupBy("batch_id", KEY).count().filter("count > 1").select(
        "batch_id"
    ).distinct().withColumn("failed", F.lit(True))
    return changes.select("batch_id").distinct().join(conflicts, "batch_id", "left").select(
        "batch_id", F.coalesce("failed", F.lit(False)).alias("failed")
    )


def applied_changes(changes: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """The distinct keyed rows of batches that apply, one per (batch, key)."""
    outcomes = batch_outcomes(changes) if outcomes is None else outcomes
    rows = changes.filter(F.col(KEY).isNotNull()).distinct()
    return rows.join(outcomes.filter("failed"), "batch_id", "left_anti")


def key_history(persons: DataFrame, applied: DataFrame) -> DataFrame:
    """Each applied (batch, key) with its action and the values before and after."""
    w = Window.partitionBy(KEY).orderBy("batch_id")
    before = persons.select(KEY, *[F.col(c).alias("p__" + c) for c in VALUES], F.lit(True).alias("__known"))
    hist = applied.select("batch_id", KEY, *VALUES, "sent_at").join(before, KEY, "left")
    prev_batch = F.lag("batch_id").over(w)
    out = hist.select(
        "batch_id", KEY, "sent_at", *VALUES,
        F.when(F.col("__known").isNotNull() | prev_batch.isNotNull(), F.lit("UPDATE"))
        .otherwise(F.lit("INSERT")).alias("action"),
        *[
            F.when(prev_batch.isNotNull(), F.lag(c).over(w)).otherwise(F.col("p__" + c)).alias("old_" + c)
            for c in VALUES
        ],
    )
    return out


def last_applied(changes: DataFrame) -> DataFrame:
    """Each key's row from its last applied batch, as the master stores it."""
    last = applied_changes(changes).groupBy(KEY).agg(F.max(F.struct("batch_id", *VALUES, "sent_at")).alias("__v"))
    return last.select(KEY, *[F.col("__v." + c).alias(c) for c in VALUES], F.col("__v.sent_at").alias("modified_date"))


def upsert_rows(persons: DataFrame, last: DataFrame) -> DataFrame:
    """``persons`` with the rows of ``last`` updated or inserted."""
    return merge_upsert(persons.select(*PERSON_COLUMNS), last, [KEY], check=False)


def build_person_upsert(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """The person master after applying every change batch in order."""
    return upsert_rows(persons, last_applied(changes))


def store_persons(store: TableStore, persons: DataFrame) -> DataFrame:
    """Write the person master, cut into buckets by key."""
    return store.write("persons", persons.select(*PERSON_COLUMNS), keys=[KEY])


def upsert_persons(store: TableStore, changes: DataFrame) -> DataFrame:
    """Apply all change batches to the stored master; only the buckets of changed persons are rewritten."""
    return store.merge("persons", last_applied(changes), upsert_rows)


def build_person_change_feed(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """Per applied batch and affected key: the action and the values written."""
    hist = key_history(persons, applied_changes(changes))
    return hist.select(
        "batch_id", KEY, "action", *VALUES, F.col("sent_at").alias("modified_date")
    )


def build_person_before_after(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """Per applied batch and affected key: old values beside new ones."""
    hist = key_history(persons, applied_changes(changes))
    pairs = []
    for c in VALUES:
        pairs += [F.col("old_" + c), F.col(c).alias("new_" + c)]
    return hist.select("batch_id", KEY, "action", *pairs)


def build_batch_report(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """Per distinct batch: ``applied`` or ``failed`` and the keys it updated and inserted."""
    outcomes = batch_outcomes(changes)
    hist = key_history(persons, applied_changes(changes, outcomes))
    counts = hist.groupBy("batch_id").agg(
        F.count(F.when(F.col("action") == "UPDATE", 1)).alias("updated"),
        F.count(F.when(F.col("action") == "INSERT", 1)).alias("inserted"),
    )
    return outcomes.join(counts, "batch_id", "left").select(
        "batch_id",
        F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("applied")).alias("status"),
        F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce("updated", F.lit(0))).cast("long").alias("updated"),
        F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce("inserted", F.lit(0))).cast("long").alias("inserted"),
    )


def snapshot_merge(persons: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Full merge of a snapshot: update names and e-mail preference, delete absent, insert new."""
    return merge_full(
        persons.select(*PERSON_COLUMNS), snapshot.select(*PERSON_COLUMNS), [KEY],
        ["first_name", "middle_name", "last_name", "email_promotion"],
    )


def key_sync(persons: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Key-only sync to a snapshot: insert new keys, delete absent ones, leave matches."""
    return merge_sync(persons.select(*PERSON_COLUMNS), snapshot.select(*PERSON_COLUMNS), [KEY])


def run_audited_merge(
    spark: SparkSession,
    store: TableStore,
    changes: DataFrame,
    user: str | None = None,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Apply all change batches to the stored ``persons`` table with an error audit.

    Every batch is published all or nothing: the new person version holds
    exactly the applied batches.  One audit row is appended per failed
    batch (the audit table is created when absent).  Returns the batch
    report, or raises ``BatchesFailedError`` carrying it when any batch
    failed, after everything else has been published.
    """
    persons = store.read("persons")
    if persons is None:
        raise ValueError("the store holds no persons table")
    report = store.write("merge_report", build_batch_report(persons, changes))
    upsert_persons(store, changes)
    stamp = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    audit = report.filter(F.col("status") == "failed").select(
        stamp.alias("error_time"),
        (F.lit(user) if user is not None else F.current_user()).alias("user_name"),
        F.lit(PROCEDURE).alias("error_procedure"),
        F.concat(F.lit("batch "), F.col("batch_id").cast("string"), F.lit(" holds different rows for one key")).alias("error_message"),
        F.lit("DUPLICATE_SOURCE_KEY").alias("error_code"),
        "batch_id",
    )
    if not store.exists("merge_audit"):
        store.write("merge_audit", audit.limit(0))
    n_failed = report.filter(F.col("status") == "failed").count()
    if n_failed:
        store.append("merge_audit", audit)
        raise BatchesFailedError("{} change batch(es) failed".format(n_failed), report)
    return report


# ------------------------------------------------- entry points over a folder

def person_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the person master to a fresh store, apply all change batches and return it as stored."""
    store = TableStore(spark, run_dir(spark, "person_upsert"))
    store_persons(store, read_table(spark, root, "persons"))
    return upsert_persons(store, read_table(spark, root, "person_changes"))


def person_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return build_person_change_feed(read_table(spark, root, "persons"), read_table(spark, root, "person_changes"))


def person_before_after(spark: SparkSession, root: str) -> DataFrame:
    return build_person_before_after(read_table(spark, root, "persons"), read_table(spark, root, "person_changes"))


def person_audited_merge(spark: SparkSession, root: str) -> DataFrame:
    """Run the audited merge in a fresh store and return the batch report.

    A failed batch is recorded in the store's ``merge_audit`` table; the
    report is returned either way.
    """
    store = TableStore(spark, run_dir(spark, "person_audited_merge"))
    store_persons(store, read_table(spark, root, "persons"))
    try:
        return run_audited_merge(spark, store, read_table(spark, root, "person_changes"))
    except BatchesFailedError as failure:
        return failure.report


# ----------------------------------------------- reference SQL (DuckDB dialect)

_APPLIED_SQL = """
    rows_ AS (SELECT DISTINCT * FROM person_changes WHERE business_entity_id IS NOT NULL),
    failed AS (SELECT DISTINCT batch_id FROM rows_ GROUP BY batch_id, business_entity_id
               HAVING count(*) > 1),
    applied AS (SELECT * FROM rows_ WHERE batch_id NOT IN (SELECT batch_id FROM failed))
"""

PERSON_UPSERT_SQL = """
WITH {applied},
last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_entity_id
                                                ORDER BY batch_id DESC) AS rn FROM applied)
    WHERE rn = 1
)
SELECT coalesce(p.business_entity_id, l.business_entity_id) AS business_entity_id,
       CASE WHEN l.business_entity_id IS NULL THEN p.person_type ELSE l.person_type END AS person_type,
       CASE WHEN l.business_entity_id IS NULL THEN p.title ELSE l.title END AS title,
       CASE WHEN l.business_entity_id IS NULL THEN p.first_name ELSE l.first_name END AS first_name,
       CASE WHEN l.business_entity_id IS NULL THEN p.middle_name ELSE l.middle_name END AS middle_name,
       CASE WHEN l.business_entity_id IS NULL THEN p.last_name ELSE l.last_name END AS last_name,
       CASE WHEN l.business_entity_id IS NULL THEN p.email_promotion ELSE l.email_promotion END
           AS email_promotion,
       CASE WHEN l.business_entity_id IS NULL THEN p.modified_date ELSE l.sent_at END AS modified_date
FROM persons p FULL OUTER JOIN last l ON p.business_entity_id = l.business_entity_id
""".format(applied=_APPLIED_SQL)

PERSON_CHANGE_FEED_SQL = """
WITH {applied}
SELECT batch_id, business_entity_id,
       CASE WHEN business_entity_id IN (SELECT business_entity_id FROM persons)
              OR lag(batch_id) OVER (PARTITION BY business_entity_id ORDER BY batch_id) IS NOT NULL
            THEN 'UPDATE' ELSE 'INSERT' END AS action,
       person_type, title, first_name, middle_name, last_name, email_promotion,
       sent_at AS modified_date
FROM applied
""".format(applied=_APPLIED_SQL)

_FEED_ACTIONS_SQL = """
    SELECT batch_id,
           CASE WHEN business_entity_id IN (SELECT business_entity_id FROM persons)
                  OR lag(batch_id) OVER (PARTITION BY business_entity_id ORDER BY batch_id) IS NOT NULL
                THEN 'UPDATE' ELSE 'INSERT' END AS action
    FROM applied
"""

PERSON_BATCH_REPORT_SQL = """
WITH {applied},
feed AS ({feed})
SELECT b.batch_id,
       CASE WHEN b.batch_id IN (SELECT batch_id FROM failed) THEN 'failed' ELSE 'applied' END AS status,
       CASE WHEN b.batch_id IN (SELECT batch_id FROM failed) THEN 0
            ELSE count(CASE WHEN f.action = 'UPDATE' THEN 1 END) END AS updated,
       CASE WHEN b.batch_id IN (SELECT batch_id FROM failed) THEN 0
            ELSE count(CASE WHEN f.action = 'INSERT' THEN 1 END) END AS inserted
FROM (SELECT DISTINCT batch_id FROM person_changes) b LEFT JOIN feed f ON b.batch_id = f.batch_id
GROUP BY b.batch_id
""".format(applied=_APPLIED_SQL, feed=_FEED_ACTIONS_SQL)
