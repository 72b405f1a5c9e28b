"""Structured Streaming jobs that keep warehouse tables current as files arrive.

Every job reads a folder of arriving files with a declared schema and
handles each micro-batch in ``foreachBatch``.  Results are published to a
``TableStore`` as new table versions, which write only the new rows or the
buckets of keys that changed; each version records the id of the
micro-batch that produced it, so a micro-batch replayed after a restart
is recognised and skipped.  Together with the stream checkpoint this makes
every job resume without losing or repeating rows.

State that must survive late data (review ids already counted, the latest
version of each match) is kept in the store as ordinary tables instead of
in a watermark-bounded state store, because late rows must still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.dates import parse_day_first_date
from starforge.plans.crime import parse_street_lines
from starforge.plans.matches import build_team_name_conformance, conform_matches, latest_versions
from starforge.plans.persons import KEY, PERSON_COLUMNS, last_applied, upsert_rows
from starforge.sources.store import BUCKET, TableStore

EPOCH = "epoch"


def _already_done(store: TableStore, table: str, epoch: int) -> bool:
    return store.meta(table).get(EPOCH, -1) >= epoch


def run_file_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> None:
    """Process every file now in ``source`` (in micro-batches) and stop."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.load(source)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------ reviews

def review_upsert_handler(store: TableStore, order: str, table: str = "reviews"):
    """Keep one current version per review id: most useful, later arrival on ties."""

    def best(rows: DataFrame) -> DataFrame:
        keys = [c for c in (BUCKET, "review_id") if c in rows.columns]
        cols = [c for c in rows.columns if c not in (*keys, "useful", order)]
        return rows.groupBy(*keys).agg(
            F.max(F.struct("useful", order, *cols)).alias("__v")
        ).select(*keys, "__v.*").select(*rows.columns)

    def handle(batch: DataFrame, epoch: int) -> None:
        if _already_done(store, table, epoch):
            return
        if store.exists(table):
            store.merge(table, batch, lambda old, new: best(store.deal(table, old.unionByName(new))), {EPOCH: epoch})
        else:
            store.write(table, best(batch), {EPOCH: epoch}, keys=["review_id"])

    return handle


def review_daily_count_handler(store: TableStore, order: str):
    """Count each review id once, in the business and day of its first arriving version."""
    table = "review_first_versions"

    def handle(batch: DataFrame, epoch: int) -> None:
        if _already_done(store, table, epoch):
            return
        firsts = batch.groupBy("review_id").agg(
            F.min_by(F.struct("business_id", "date", "stars"), F.col(order)).alias("__v")
        ).select("review_id", "__v.*")
        seen = store.read(table)
        if seen is not None:
            firsts = firsts.join(seen.select("review_id"), "review_id", "left_anti")
        store.append(table, firsts.select("review_id", "business_id", "date", "stars"), {EPOCH: epoch})

    return handle


def daily_counts_view(store: TableStore) -> DataFrame:
    """Reviews and their mean stars per business and day, counted from the stored first versions."""
    firsts = store.read("review_first_versions").withColumn("day", F.to_date(F.substring("date", 1, 10)))
    return firsts.groupBy("business_id", "day").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")
    )


# -------------------------------------------------------------------- crime

def crime_record_handler(store: TableStore):
    """Append parsed lines to ``crime_records`` and rejected ones to ``crime_quarantine``, each line once.

    A line that arrives again, in this micro-batch or a later one, is found by its file and number;
    only the buckets of the files at hand are searched for it.
    """
    place = ["file_path", "line_no"]

    def handle(batch: DataFrame, epoch: int) -> None:
        for table, rows in zip(("crime_records", "crime_quarantine"), parse_street_lines(batch)):
            if _already_done(store, table, epoch):
                continue
            if store.exists(table):
                stored = store.read(table, store.buckets_of(table, rows)).select(*place)
                store.append(table, rows.join(stored, place, "left_anti"), {EPOCH: epoch})
            else:
                store.write(table, rows, {EPOCH: epoch}, keys=["file_path"])

    return handle


# ------------------------------------------------------------------ matches

def match_clean_handler(store: TableStore, master: DataFrame):
    """Keep the latest staged version of each match and the clean rows current.

    Both tables are cut by division and day, so that a micro-batch touches the same buckets of both.
    """
    latest, clean = "match_stage_latest", "clean_matches"

    def versions(rows: DataFrame) -> DataFrame:
        return latest_versions(rows.drop("match_day")).withColumnRenamed("__date", "match_day")

    def conformed(rows: DataFrame) -> DataFrame:
        return conform_matches(rows, build_team_name_conformance(rows, master), "match_day")

    def handle(batch: DataFrame, epoch: int) -> None:
        if _already_done(store, clean, epoch):
            return
        new = versions(batch)
        if not store.exists(latest):
            store.write(latest, new, {EPOCH: epoch}, keys=["division", "match_day"])
        # The buckets are looked up once for both tables, from rows that need no grouping by match.
        dated = batch.withColumn("match_day", parse_day_first_date("match_date")).filter(F.col("match_day").isNotNull())
        touched = store.buckets_of(latest, dated)
        if not _already_done(store, latest, epoch):
            store.merge(latest, new, lambda old, rows: versions(old.unionByName(rows)), {EPOCH: epoch}, touched)
        if store.exists(clean):
            store.merge(clean, new, lambda *_: conformed(store.read(latest, touched)), {EPOCH: epoch}, touched)
        else:
            store.write(clean, conformed(store.read(latest)), {EPOCH: epoch}, keys=["division", "match_date"])

    return handle


# ------------------------------------------------------------------ persons

def person_batch_handler(store: TableStore):
    """Keep the person master equal to the first master with all change batches seen so far.

    Changes are stored first and applied as a set, so a batch that arrives in several
    micro-batches is still judged and applied as one, and a stop between two writes loses nothing.
    """
    before = "persons_before_stream"

    def handle(batch: DataFrame, epoch: int) -> None:
        if _already_done(store, "persons", epoch):
            return
        if not store.exists(before):
            first = store.read("persons").select(*PERSON_COLUMNS)
            store.write(before, first, keys=[KEY], buckets=store.buckets_for("persons"))
        if not _already_done(store, "person_change_log", epoch):
            store.append("person_change_log", batch, {EPOCH: epoch})
        log = store.read("person_change_log")
        if EPOCH not in store.meta("persons"):
            # The first micro-batch cuts the master into the same buckets as its first state.
            rows = upsert_rows(store.read(before), last_applied(log))
            store.write("persons", rows, {EPOCH: epoch}, keys=[KEY], buckets=store.record(before)["buckets"])
            return
        # A late row can turn a whole batch down, so all persons of the batches at hand are looked at again.
        moved = log.join(batch.select("batch_id").distinct(), "batch_id", "left_semi").filter(F.col(KEY).isNotNull())
        touched = store.buckets_of("persons", moved)
        last = last_applied(log).filter(store.bucket("persons").isin(touched))
        store.merge("persons", moved, lambda *_: upsert_rows(store.read(before, touched), last), {EPOCH: epoch}, touched)

    return handle
