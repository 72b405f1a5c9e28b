"""Each query with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows
from starforge.plans import crime, orders, persons, reviews

CASES = [
    (reviews.user_dimension, reviews.USER_DIMENSION_SQL, ["review_users"]),
    (reviews.review_detail_dimension, reviews.REVIEW_DETAIL_DIMENSION_SQL, ["reviews"]),
    (reviews.review_fact, reviews.REVIEW_FACT_SQL, ["reviews", "businesses", "review_users"]),
    (reviews.user_friend_bridge, reviews.USER_FRIEND_BRIDGE_SQL, ["review_users"]),
    (reviews.orphan_reviews, reviews.ORPHAN_REVIEWS_SQL, ["reviews", "businesses", "review_users"]),
    (reviews.business_rating_summary, reviews.BUSINESS_RATING_SUMMARY_SQL, ["reviews", "businesses"]),
    (reviews.user_review_activity, reviews.USER_REVIEW_ACTIVITY_SQL, ["reviews"]),
    (reviews.monthly_review_volume, reviews.MONTHLY_REVIEW_VOLUME_SQL, ["reviews"]),
    (reviews.review_word_ratings, reviews.REVIEW_WORD_RATINGS_SQL, ["reviews"]),
    (reviews.category_business_counts, reviews.CATEGORY_BUSINESS_COUNTS_SQL, ["businesses"]),
    (reviews.user_elite_years, reviews.USER_ELITE_YEARS_SQL, ["review_users"]),
    (reviews.business_open_hours, reviews.BUSINESS_OPEN_HOURS_SQL, ["businesses"]),
    (orders.order_day_expansion, orders.ORDER_DAY_EXPANSION_SQL, ["order_headers"]),
    (orders.open_orders_per_day, orders.OPEN_ORDERS_PER_DAY_SQL, ["order_headers"]),
    (crime.crime_street_records, crime.CRIME_STREET_RECORDS_SQL, ["crime_lines"]),
    (crime.crime_monthly_counts, crime.CRIME_MONTHLY_COUNTS_SQL, ["crime_lines"]),
    (crime.crime_outcome_summary, crime.CRIME_OUTCOME_SUMMARY_SQL, ["crime_lines"]),
    (crime.crime_location_top, crime.CRIME_LOCATION_TOP_SQL, ["crime_lines"]),
    (crime.crime_area_year_change, crime.CRIME_AREA_YEAR_CHANGE_SQL, ["crime_lines"]),
    (crime.crime_csv_consolidation, crime.CRIME_CSV_CONSOLIDATION_SQL, ["crime_lines"]),
    (persons.person_upsert, persons.PERSON_UPSERT_SQL, ["persons", "person_changes"]),
    (persons.person_change_feed, persons.PERSON_CHANGE_FEED_SQL, ["persons", "person_changes"]),
    (persons.person_audited_merge, persons.PERSON_BATCH_REPORT_SQL, ["persons", "person_changes"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, query, sql, tables):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip("no {} tables".format(scale))
    assert_same_rows(query(spark, folder), sql, folder, tables)
