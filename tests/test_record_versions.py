"""Edited, repeated and split records keep every row that counts."""

from __future__ import annotations

from starforge.plans.crime import parse_street_lines
from starforge.plans.reviews import build_business_reviewer_estimate, build_review_fact
from starforge.session import run_dir
from starforge.sources.store import TableStore
from starforge.streaming.jobs import crime_record_handler, daily_counts_view, person_batch_handler, review_daily_count_handler

PERSON = "business_entity_id long, person_type string, title string, first_name string, middle_name string, last_name string, email_promotion int"


def person(key, name):
    return (key, "EM", None, name, None, "Made-up", 0)


def test_an_edited_review_is_two_facts(spark):
    reviews = spark.createDataFrame(
        [("r1", "u", "b", "first", "2020-01-02 03:04:05"), ("r1", "u", "b", "edited", "2020-01-02 03:04:05"), ("r1", "u", "b", "edited", "2020-01-02 03:04:05")],
        "review_id string, user_id string, business_id string, text string, date string",
    )
    known = spark.createDataFrame([("u", "b")], "user_id string, business_id string")
    assert build_review_fact(reviews, known, known).count() == 2


def test_reviewers_are_counted_exactly(spark):
    rows = spark.range(60_000).selectExpr("cast(id % 5000 as string) business_id", "cast(id % 60000 as string) user_id")
    assert [r.reviewers for r in build_business_reviewer_estimate(rows).select("reviewers").distinct().collect()] == [12]


def test_a_stored_crime_line_that_repeats_is_one_record(spark):
    path = "d/2020-01/2020-01-metropolitan-street.csv"
    line = "x,2020-01,M,M,-0.1,51.5,Here,E1,Area,Theft,None,"
    rows = spark.createDataFrame([(path, 2, line), (path, 2, line), (path, 3, line)], "file_path string, line_no int, line string")
    assert parse_street_lines(rows)[0].count() == 2


def test_a_change_batch_split_over_two_deliveries_is_applied_whole(spark):
    store = TableStore(spark, run_dir(spark, "test-persons"))
    store.write("persons", spark.createDataFrame([(*person(1, "Ada"), None)], PERSON + ", modified_date timestamp_ntz"))
    change = lambda *rows: spark.createDataFrame([(5, None, *r) for r in rows], "batch_id long, sent_at timestamp_ntz, " + PERSON)
    handle = person_batch_handler(store)
    handle(change(person(2, "Bo")), 0)
    handle(change(person(3, "Cy")), 1)
    handle(change(person(3, "Cy")), 1)  # delivered again after a stop
    assert sorted(r.business_entity_id for r in store.read("persons").collect()) == [1, 2, 3]


def test_a_small_person_master_is_kept_in_one_file_folder(spark):
    store = TableStore(spark, run_dir(spark, "test-persons"))
    store.write("persons", spark.createDataFrame([(*person(n, "Ada"), None) for n in range(200)], PERSON + ", modified_date timestamp_ntz"))
    handle = person_batch_handler(store)
    for epoch in (0, 1):
        rows = [(epoch, None, *person(n, "Bo")) for n in range(epoch, 200, 2)]
        handle(spark.createDataFrame(rows, "batch_id long, sent_at timestamp_ntz, " + PERSON), epoch)
        assert len(store.record("persons")["folders"]) == 1
    assert [tuple(r) for r in store.read("persons").groupBy("first_name").count().collect()] == [("Bo", 200)]


def test_a_review_is_counted_once_however_often_it_arrives(spark):
    store = TableStore(spark, run_dir(spark, "test-counts"))
    rows = spark.createDataFrame([("r1", "b", "2020-01-02 00:00:00", 4.0, 1), ("r2", "b", "2020-01-02 00:00:00", 2.0, 2)],
                                 "review_id string, business_id string, date string, stars double, n int")
    handle = review_daily_count_handler(store, "n")
    for epoch in (0, 0, 1):
        handle(rows, epoch)
    assert [(r.reviews, r.avg_stars) for r in daily_counts_view(store).collect()] == [(2, 3.0)]


def test_a_crime_line_that_arrives_again_is_stored_once(spark):
    store = TableStore(spark, run_dir(spark, "test-crimes"))
    path = "d/2020-01/2020-01-metropolitan-street.csv"
    lines = [(path, n, "x,2020-01,M,M,-0.1,51.5,Here,E1,Area,Theft,None," if n < 4 else "broken") for n in range(2, 6)]
    feed = lambda rows: spark.createDataFrame(rows, "file_path string, line_no int, line string")
    handle = crime_record_handler(store)
    for epoch, rows in enumerate([lines[:2], lines, lines + lines]):
        handle(feed(rows), epoch)
        handle(feed(rows), epoch)
    assert sorted(r.line_no for r in store.read("crime_records").collect()) == [2, 3]
    assert sorted(r.line_no for r in store.read("crime_quarantine").collect()) == [4, 5]
