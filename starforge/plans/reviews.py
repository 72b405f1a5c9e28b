"""Review site export: user, business and review records to a Parquet star.

The star holds a user dimension, a business dimension (flattened and
cleaned attributes plus 34 amenity flags), a review detail dimension, a
keys-only review fact and a user-friend bridge.  Reports over the same
records cover per-business and per-user activity, monthly volume,
categories, opening hours, elite years, the friend graph and a star
rating model.

Review records may repeat: exact copies collapse, and a review id sent
again with edited text counts once, as its version with the most useful
votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType,
)

from starforge.functions.dates import parse_timestamp
from starforge.functions.dicts import dict_entries
from starforge.functions.text import blank_to_null, clean_repr
from starforge.operators.graph import connected_components, pagerank
from starforge.operators.reshape import explode_bridge, split_list
from starforge.session import read_table, run_dir

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Scalar business attributes, cleaned one by one into their own columns.
SCALAR_ATTRIBUTES = [
    "AcceptsInsurance", "AgesAllowed", "Alcohol", "BYOB", "BYOBCorkage", "BikeParking",
    "BusinessAcceptsBitcoin", "BusinessAcceptsCreditCards", "ByAppointmentOnly", "Caters",
    "CoatCheck", "Corkage", "DietaryRestrictions", "DogsAllowed", "DriveThru", "GoodForDancing",
    "GoodForKids", "HairSpecializesIn", "HappyHour", "HasTV", "NoiseLevel", "Open24Hours",
    "OutdoorSeating", "RestaurantsAttire", "RestaurantsCounterService", "RestaurantsDelivery",
    "RestaurantsGoodForGroups", "RestaurantsPriceRange2", "RestaurantsReservations",
    "RestaurantsTableService", "RestaurantsTakeOut", "Smoking", "WheelchairAccessible", "WiFi",
]

# Dict attributes: (field, output prefix, [(key, output suffix), ...]) in key order.
DICT_ATTRIBUTES = [
    ("GoodForMeal", "HasGoodForMeal_", [
        ("breakfast", "breakfast"), ("brunch", "brunch"), ("dessert", "dessert"),
        ("dinner", "dinner"), ("latenight", "latenight"), ("lunch", "lunch"),
    ]),
    ("BusinessParking", "HasBusinessParking_", [
        ("garage", "garage"), ("lot", "lot"), ("street", "street"), ("valet", "valet"),
        ("validated", "validated"),
    ]),
    ("Music", "IncludesMusic_", [
        ("background_music", "backgroundMusic"), ("dj", "dj"), ("jukebox", "jukebox"),
        ("karaoke", "karaoke"), ("live", "live"), ("no_music", "noMusic"), ("video", "video"),
    ]),
    ("BestNights", "IsBestNight_", [
        ("friday", "Friday"), ("monday", "Monday"), ("saturday", "Saturday"),
        ("sunday", "Sunday"), ("thursday", "Thursday"), ("tuesday", "Tuesday"),
        ("wednesday", "Wednesday"),
    ]),
    ("Ambience", "IsAmbience_", [
        ("casual", "Casual"), ("classy", "Classy"), ("divey", "Divey"), ("hipster", "Hipster"),
        ("intimate", "Intimate"), ("romantic", "Romantic"), ("touristy", "Touristy"),
        ("trendy", "Trendy"), ("upscale", "Upscale"),
    ]),
]

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

USER_SCHEMA = StructType(
    [
        StructField("user_id", StringType()), StructField("name", StringType()),
        StructField("review_count", LongType()), StructField("yelping_since", StringType()),
        StructField("useful", LongType()), StructField("funny", LongType()),
        StructField("cool", LongType()), StructField("elite", StringType()),
        StructField("friends", StringType()), StructField("fans", LongType()),
        StructField("average_stars", DoubleType()),
    ]
    + [StructField("compliment_" + c, LongType()) for c in [
        "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer",
        "photos"]]
)

BUSINESS_SCHEMA = StructType(
    [
        StructField("business_id", StringType()), StructField("name", StringType()),
        StructField("address", StringType()), StructField("city", StringType()),
        StructField("state", StringType()), StructField("postal_code", StringType()),
        StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
        StructField("stars", DoubleType()), StructField("review_count", LongType()),
        StructField("is_open", LongType()),
        StructField("attributes", StructType(
            [StructField(a, StringType()) for a in SCALAR_ATTRIBUTES]
            + [StructField(d[0], StringType()) for d in DICT_ATTRIBUTES]
        )),
        StructField("categories", StringType()),
        StructField("hours", StructType([StructField(d, StringType()) for d in WEEKDAYS])),
    ]
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", StringType()), StructField("user_id", StringType()),
        StructField("business_id", StringType()), StructField("stars", DoubleType()),
        StructField("useful", LongType()), StructField("funny", LongType()),
        StructField("cool", LongType()), StructField("text", StringType()),
        StructField("date", StringType()),
    ]
)


# Characters deleted from a review's text before its words are counted.
WORD_PUNCTUATION = "{}_\"'():;,.!?-"


# ------------------------------------------------------------------- helpers

def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id: the version with the most useful votes.

    An aggregation over the id (not a window), so partial aggregation
    collapses copies before the shuffle.
    """
    cols = [c for c in reviews.columns if c not in ("review_id", "useful")]
    best = reviews.groupBy("review_id").agg(
        F.max(F.struct("useful", *cols)).alias("__v")
    )
    return best.select("review_id", "__v.*").select(*reviews.columns)


# ----------------------------------------------------------------- the star

def build_user_dimension(users: DataFrame) -> DataFrame:
    """Distinct user rows with the 22 fields; ``name`` becomes ``user_name``."""
    cols = [
        "user_id", F.col("name").alias("user_name"), "review_count", "yelping_since", "friends",
        "useful", "funny", "cool", "fans", "elite", "average_stars",
        *["compliment_" + c for c in [
            "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer",
            "photos"]],
    ]
    return users.select(*cols).distinct()


def build_business_dimension(businesses: DataFrame) -> DataFrame:
    """Distinct businesses: 8 base columns, 34 cleaned attributes and 34 flags.

    Scalar attributes lose a ``u'`` prefix and quotes and are title-cased.
    Flags are read from the dict attributes by key.  Blank values become
    NULL, NULL text becomes ``Unknown`` and the price range becomes an
    integer with 0 when missing.  City, state, categories, hours and open
    status are left out.
    """
    base = [
        "business_id", "address", "latitude", "longitude",
        F.col("name").alias("business_name"), "postal_code",
        F.col("review_count").alias("business_review_count"),
        F.col("stars").alias("business_stars"),
    ]
    attrs = [blank_to_null(clean_repr(F.col("attributes").getField(a))).alias(a)
             for a in SCALAR_ATTRIBUTES]
    # Parse each dict text once into a map; the flags then read it by key.
    maps = [
        F.map_from_entries(dict_entries(F.col("attributes").getField(field))).alias("__" + field)
        for field, _, _ in DICT_ATTRIBUTES
    ]
    parsed = businesses.select(*base, *attrs, *maps)
    flags = []
    for field, prefix, keys in DICT_ATTRIBUTES:
        for key, suffix in keys:
            flags.append(
                blank_to_null(F.try_element_at(F.col("__" + field), F.lit(key))).alias(prefix + suffix)
            )
    base_names = [c for c in parsed.columns if not c.startswith("__")]
    wide = parsed.select(*base_names, *flags)
    text_cols = [a for a in SCALAR_ATTRIBUTES if a != "RestaurantsPriceRange2"] + [
        prefix + suffix for _, prefix, keys in DICT_ATTRIBUTES for _, suffix in keys
    ]
    filled = wide.withColumn(
        "RestaurantsPriceRange2",
        F.coalesce(F.expr("try_cast(RestaurantsPriceRange2 AS INT)"), F.lit(0)),
    ).na.fill("Unknown", subset=text_cols)
    return filled.distinct()


def build_review_detail_dimension(reviews: DataFrame) -> DataFrame:
    """Distinct review detail rows; stars, useful, text and date renamed."""
    return reviews.select(
        "review_id",
        F.col("stars").alias("review_stars"),
        F.col("useful").alias("review_useful"),
        "funny",
        "cool",
        F.col("text").alias("review_text"),
        F.col("date").alias("review_date"),
    ).distinct()


def build_review_fact(reviews: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """One row per distinct review record: id, date and its parts, and the ids found in their tables.

    Ids missing from their table become NULL (the review is kept).  The
    lookups join against distinct id lists, so repeated master rows never
    multiply reviews; a business holding a large share of reviews is split
    by adaptive skew-join handling.
    """
    rows = reviews.distinct().select("review_id", "date", "business_id", "user_id")
    biz = businesses.select(F.col("business_id").alias("__b")).distinct()
    usr = users.select(F.col("user_id").alias("__u")).distinct()
    ts = parse_timestamp("date", DATE_FORMAT)
    return (
        rows.join(biz, rows.business_id == biz.__b, "left")
        .join(usr, rows.user_id == usr.__u, "left")
        .select(
            "review_id",
            ts.alias("review_date"),
            F.year(ts).alias("review_year"),
            F.month(ts).alias("review_month"),
            F.dayofmonth(ts).alias("review_day"),
            F.col("__b").alias("business_id"),
            F.col("__u").alias("user_id"),
        )
    )


def build_user_friend_bridge(users: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) pairs from the friend lists; ``None`` is no friend."""
    return explode_bridge(users, "user_id", "friends", "friend_id", ",", ("None",))


# ------------------------------------------------------------------ reports

def build_orphan_reviews(reviews: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Reviews naming a business or user absent from the records, with which is missing."""
    rows = reviews.select("review_id", "business_id", "user_id").distinct()
    biz = businesses.select(F.col("business_id").alias("__b")).distinct()
    usr = users.select(F.col("user_id").alias("__u")).distinct()
    flagged = (
        rows.join(biz, rows.business_id == biz.__b, "left")
        .join(usr, rows.user_id == usr.__u, "left")
        .select(
            "review_id", "business_id", "user_id",
            F.col("__b").isNull().alias("missing_business"),
            F.col("__u").isNull().alias("missing_user"),
        )
    )
    return flagged.filter(F.col("missing_business") | F.col("missing_user"))


def build_business_rating_summary(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per reviewed business: count, mean stars, first and last review and its name."""
    cur = current_reviews(reviews.drop("text")).withColumn("__ts", parse_timestamp("date", DATE_FORMAT))
    agg = cur.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.min("__ts").alias("first_review"),
        F.max("__ts").alias("last_review"),
    )
    names = businesses.groupBy("business_id").agg(F.min("name").alias("name"))
    return agg.join(names, "business_id", "left").select(
        "business_id", "name", "reviews", "avg_stars", "first_review", "last_review"
    )


def build_user_review_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewing user: count, mean stars given, useful votes, first and last review."""
    cur = current_reviews(reviews.drop("text")).withColumn("__ts", parse_timestamp("date", DATE_FORMAT))
    return cur.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars_given"),
        F.sum("useful").cast("long").alias("useful_votes"),
        F.min("__ts").alias("first_review"),
        F.max("__ts").alias("last_review"),
    )


def build_monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Per month: reviews, mean stars, distinct businesses and users."""
    cur = current_reviews(reviews.drop("text")).withColumn(
        "month", F.date_format(parse_timestamp("date", DATE_FORMAT), "yyyy-MM")
    )
    return cur.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.countDistinct("business_id").alias("businesses"),
        F.countDistinct("user_id").alias("users"),
    )


def build_category_business_counts(businesses: DataFrame) -> DataFrame:
    """Businesses listing each category and their mean rating, each business once."""
    cats = businesses.select(
        "business_id", "stars", F.explode(F.array_distinct(split_list("categories", ","))).alias("category")
    ).distinct()
    return cats.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"), F.avg("stars").alias("avg_stars")
    )


def build_business_amenity_flags(businesses: DataFrame) -> DataFrame:
    """Long form of the five dict attributes: (business, attribute, key, value)."""
    per_attr = F.array(*[
        F.struct(F.lit(field).alias("attribute"),
                 dict_entries(F.col("attributes").getField(field)).alias("entries"))
        for field, _, _ in DICT_ATTRIBUTES
    ])
    rows = businesses.select("business_id", F.inline(per_attr))
    return rows.select(
        "business_id", "attribute", F.inline("entries")
    ).select("business_id", "attribute", "key", "value").distinct()


def build_business_open_hours(businesses: DataFrame) -> DataFrame:
    """Opening and closing minute per business and weekday; closing after midnight flagged."""
    days = F.array(*[
        F.struct(F.lit(d).alias("weekday"), F.col("hours").getField(d).alias("text"))
        for d in WEEKDAYS
    ])
    pattern = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"

    def minute(h: int, m: int) -> Column:
        return (
            F.regexp_extract("text", pattern, h).cast("int") * 60
            + F.regexp_extract("text", pattern, m).cast("int")
        )

    rows = businesses.select("business_id", F.inline(days)).filter(
        F.col("text").isNotNull() & F.col("text").rlike(pattern)
    )
    return rows.select(
        "business_id", "weekday",
        minute(1, 2).alias("opens"), minute(3, 4).alias("closes"),
    ).withColumn("closes_next_day", F.col("closes") <= F.col("opens")).distinct()


def build_user_elite_years(users: DataFrame) -> DataFrame:
    """One row per user and year listed in the elite column."""
    years = users.select("user_id", F.explode(split_list("elite", ",")).alias("__y"))
    year = F.col("__y").try_cast("int")
    return years.filter(F.col("__y").rlike(r"^[0-9]+$") & year.isNotNull()).select(
        "user_id", year.alias("year")
    ).distinct()


def build_review_word_ratings(reviews: DataFrame) -> DataFrame:
    """For every word, how many reviews use it and their mean stars.

    A review counts once, as its most useful version, and a word once in a review.
    """
    version = F.max(F.struct("useful", "date", "text", "stars")).alias("v")
    current = reviews.groupBy("review_id").agg(version).select("v.text", "v.stars")
    plain = F.lower(F.translate("text", WORD_PUNCTUATION, ""))
    words = F.array_distinct(F.split(plain, "[ \\t\\n\\r]+"))
    return current.select(F.explode(words).alias("word"), "stars").filter("word <> ''").groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")
    )


def build_review_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of text length per review year."""
    rows = reviews.distinct().select(
        F.year(parse_timestamp("date", DATE_FORMAT)).alias("year"),
        F.char_length("text").alias("__len"),
    )
    q = F.percentile_approx("__len", [0.5, 0.9], accuracy)
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("reviews"), q.alias("__q")).select(
        "year", "reviews", F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
    )


def build_business_reviewer_estimate(reviews: DataFrame) -> DataFrame:
    """Distinct reviewers per business.

    Counted exactly: a sketch only bounds its usual error, and most businesses have few reviewers.
    """
    return reviews.groupBy("business_id").agg(F.count_distinct("user_id").alias("reviewers"))


def build_friend_graph_components(users: DataFrame) -> DataFrame:
    """Connected groups of the undirected friend graph, labelled by their least id."""
    bridge = build_user_friend_bridge(users)
    return connected_components(users.select("user_id"), bridge, "user_id", "user_id", "friend_id")


def build_user_friend_rank(users: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of each user in the directed friend graph."""
    bridge = build_user_friend_bridge(users)
    return pagerank(users.select("user_id"), bridge, "user_id", "user_id", "friend_id")


def build_review_star_model(reviews: DataFrame, test: Column) -> DataFrame:
    """Train a text-to-stars classifier on the reviews outside ``test``; score the rest.

    TF-IDF features over word unigrams and bigrams feed a multinomial
    logistic regression.  The fits pass over the training reviews many
    times, so their term counts are made once and stored.  Returns
    ``(review_id, predicted)`` for the test reviews, one per review id (its
    current version).
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer

    rows = reviews.distinct()
    train = rows.filter(~test).select("text", F.col("stars").alias("label"))
    scored = current_reviews(reviews).filter(test).select("review_id", "text")
    terms = PipelineModel([
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
    ])
    learner = Pipeline(stages=[
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           family="multinomial"),
    ])
    spark = reviews.sparkSession
    counts = run_dir(spark, "review_star_model") + "/term_counts"
    terms.transform(train).select("label", "tf").write.parquet(counts)
    model = learner.fit(spark.read.parquet(counts))
    return model.transform(terms.transform(scored)).select("review_id", F.col("prediction").alias("predicted"))


def held_out(review_id: str = "review_id") -> Column:
    """Reviews whose id ends in a hex letter A-F (any case) form the test set."""
    return F.col(review_id).rlike("[A-Fa-f]$")


# ------------------------------------------------- entry points over a folder

def _t(spark, root, name):
    return read_table(spark, root, name)


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_user_dimension(_t(spark, root, "review_users"))


def business_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_business_dimension(_t(spark, root, "businesses"))


def review_detail_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_review_detail_dimension(_t(spark, root, "reviews"))


def review_fact(spark: SparkSession, root: str) -> DataFrame:
    return build_review_fact(_t(spark, root, "reviews"), _t(spark, root, "businesses"),
                             _t(spark, root, "review_users"))


def user_friend_bridge(spark: SparkSession, root: str) -> DataFrame:
    return build_user_friend_bridge(_t(spark, root, "review_users"))


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    return build_orphan_reviews(_t(spark, root, "reviews"), _t(spark, root, "businesses"),
                                _t(spark, root, "review_users"))


def business_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_business_rating_summary(_t(spark, root, "reviews"), _t(spark, root, "businesses"))


def user_review_activity(spark: SparkSession, root: str) -> DataFrame:
    return build_user_review_activity(_t(spark, root, "reviews"))


def review_word_ratings(spark: SparkSession, root: str) -> DataFrame:
    return build_review_word_ratings(_t(spark, root, "reviews"))


def monthly_review_volume(spark: SparkSession, root: str) -> DataFrame:
    return build_monthly_review_volume(_t(spark, root, "reviews"))


def category_business_counts(spark: SparkSession, root: str) -> DataFrame:
    return build_category_business_counts(_t(spark, root, "businesses"))


def business_amenity_flags(spark: SparkSession, root: str) -> DataFrame:
    return build_business_amenity_flags(_t(spark, root, "businesses"))


def business_open_hours(spark: SparkSession, root: str) -> DataFrame:
    return build_business_open_hours(_t(spark, root, "businesses"))


def user_elite_years(spark: SparkSession, root: str) -> DataFrame:
    return build_user_elite_years(_t(spark, root, "review_users"))


def review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return build_review_length_quantiles(_t(spark, root, "reviews"))


def business_reviewer_estimate(spark: SparkSession, root: str) -> DataFrame:
    return build_business_reviewer_estimate(_t(spark, root, "reviews"))


def friend_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return build_friend_graph_components(_t(spark, root, "review_users"))


def user_friend_rank(spark: SparkSession, root: str) -> DataFrame:
    return build_user_friend_rank(_t(spark, root, "review_users"))


def review_star_model(spark: SparkSession, root: str) -> DataFrame:
    return build_review_star_model(_t(spark, root, "reviews"), held_out())


# ----------------------------------------------- reference SQL (DuckDB dialect)
# Each statement states a query's expected result over tables registered
# under their own names; the tests compare the Spark result with it.

CURRENT_REVIEWS_SQL = """
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY useful DESC, user_id DESC, business_id DESC, stars DESC, funny DESC,
                     cool DESC, text DESC, date DESC) AS rn
        FROM (SELECT DISTINCT * FROM reviews)
    ) WHERE rn = 1
"""

USER_DIMENSION_SQL = """
SELECT DISTINCT user_id, name AS user_name, review_count, yelping_since, friends, useful, funny,
       cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile,
       compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool,
       compliment_funny, compliment_writer, compliment_photos
FROM review_users
"""

REVIEW_DETAIL_DIMENSION_SQL = """
SELECT DISTINCT review_id, stars AS review_stars, useful AS review_useful, funny, cool,
       text AS review_text, date AS review_date
FROM reviews
"""

REVIEW_FACT_SQL = """
WITH r AS (SELECT review_id, date, business_id, user_id FROM (SELECT DISTINCT * FROM reviews)),
     b AS (SELECT DISTINCT business_id FROM businesses),
     u AS (SELECT DISTINCT user_id FROM review_users)
SELECT r.review_id,
       strptime(r.date, '%Y-%m-%d %H:%M:%S') AS review_date,
       year(strptime(r.date, '%Y-%m-%d %H:%M:%S'))::INT AS review_year,
       month(strptime(r.date, '%Y-%m-%d %H:%M:%S'))::INT AS review_month,
       day(strptime(r.date, '%Y-%m-%d %H:%M:%S'))::INT AS review_day,
       b.business_id, u.user_id
FROM r LEFT JOIN b ON r.business_id = b.business_id LEFT JOIN u ON r.user_id = u.user_id
"""

USER_FRIEND_BRIDGE_SQL = """
SELECT DISTINCT user_id, friend_id FROM (
    SELECT user_id, trim(unnest(string_split(friends, ','))) AS friend_id FROM review_users
) WHERE friend_id <> '' AND friend_id <> 'None'
"""

ORPHAN_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, user_id FROM reviews)
SELECT review_id, business_id, user_id,
       business_id NOT IN (SELECT business_id FROM businesses) AS missing_business,
       user_id NOT IN (SELECT user_id FROM review_users) AS missing_user
FROM r
WHERE business_id NOT IN (SELECT business_id FROM businesses)
   OR user_id NOT IN (SELECT user_id FROM review_users)
"""

BUSINESS_RATING_SUMMARY_SQL = """
WITH cur AS ({current})
SELECT c.business_id, n.name, count(*) AS reviews, avg(c.stars) AS avg_stars,
       min(strptime(c.date, '%Y-%m-%d %H:%M:%S')) AS first_review,
       max(strptime(c.date, '%Y-%m-%d %H:%M:%S')) AS last_review
FROM cur c LEFT JOIN (SELECT business_id, min(name) AS name FROM businesses GROUP BY 1) n
  ON c.business_id = n.business_id
GROUP BY c.business_id, n.name
""".format(current=CURRENT_REVIEWS_SQL)

USER_REVIEW_ACTIVITY_SQL = """
WITH cur AS ({current})
SELECT user_id, count(*) AS reviews, avg(stars) AS avg_stars_given,
       sum(useful)::BIGINT AS useful_votes,
       min(strptime(date, '%Y-%m-%d %H:%M:%S')) AS first_review,
       max(strptime(date, '%Y-%m-%d %H:%M:%S')) AS last_review
FROM cur GROUP BY user_id
""".format(current=CURRENT_REVIEWS_SQL)

MONTHLY_REVIEW_VOLUME_SQL = """
WITH cur AS ({current})
SELECT strftime(strptime(date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, count(*) AS reviews,
       avg(stars) AS avg_stars, count(DISTINCT business_id) AS businesses,
       count(DISTINCT user_id) AS users
FROM cur GROUP BY 1
""".format(current=CURRENT_REVIEWS_SQL)

REVIEW_WORD_RATINGS_SQL = """
WITH v AS (
    SELECT text, stars FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id
        ORDER BY useful DESC NULLS LAST, date DESC NULLS LAST, text DESC NULLS LAST, stars DESC NULLS LAST) = 1
), w AS (
    SELECT stars, unnest(list_distinct(string_split_regex(
        lower(regexp_replace(text, '[{}_"''():;,.!?-]', '', 'g')), '[ \\t\\n\\r]+'))) AS word FROM v
)
SELECT word, count(*) AS reviews, avg(stars) AS avg_stars FROM w WHERE word <> '' GROUP BY word
"""

CATEGORY_BUSINESS_COUNTS_SQL = """
WITH c AS (
    SELECT DISTINCT business_id, stars, trim(unnest(string_split(categories, ','))) AS category
    FROM businesses WHERE categories IS NOT NULL
)
SELECT category, count(*) AS businesses, avg(stars) AS avg_stars
FROM c WHERE category <> '' GROUP BY category
"""

USER_ELITE_YEARS_SQL = """
SELECT DISTINCT user_id, y::INT AS year FROM (
    SELECT user_id, trim(unnest(string_split(elite, ','))) AS y FROM review_users
) WHERE regexp_full_match(y, '[0-9]+')
"""

BUSINESS_OPEN_HOURS_SQL = """
WITH d AS (
    SELECT DISTINCT business_id, w.weekday, w.txt FROM businesses,
    LATERAL (VALUES ('Monday', hours.Monday), ('Tuesday', hours.Tuesday),
                    ('Wednesday', hours.Wednesday), ('Thursday', hours.Thursday),
                    ('Friday', hours.Friday), ('Saturday', hours.Saturday),
                    ('Sunday', hours.Sunday)) AS w(weekday, txt)
    WHERE hours IS NOT NULL AND regexp_full_match(w.txt, '[0-9]{1,2}:[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}')
), m AS (
    SELECT business_id, weekday,
        (split_part(split_part(txt, '-', 1), ':', 1)::INT * 60
         + split_part(split_part(txt, '-', 1), ':', 2)::INT) AS opens,
        (split_part(split_part(txt, '-', 2), ':', 1)::INT * 60
         + split_part(split_part(txt, '-', 2), ':', 2)::INT) AS closes
    FROM d
)
SELECT business_id, weekday, opens, closes, closes <= opens AS closes_next_day FROM m
"""


# ------------------------------------------------------------------ the job

STAR_TABLES = [
    "user_dimension", "business_dimension", "review_detail_dimension", "review_fact",
    "user_friend_bridge",
]


def export_review_star(
    users: DataFrame, businesses: DataFrame, reviews: DataFrame, out_root: str
) -> DataFrame:
    """Write the five star datasets under ``out_root`` (replacing them) and count their rows."""
    from starforge.sources.files import write_parquet_tables

    tables = {
        "user_dimension": build_user_dimension(users),
        "business_dimension": build_business_dimension(businesses),
        "review_detail_dimension": build_review_detail_dimension(reviews),
        "review_fact": build_review_fact(reviews, businesses, users),
        "user_friend_bridge": build_user_friend_bridge(users),
    }
    stored = write_parquet_tables(tables, out_root)
    counts = None
    for name in STAR_TABLES:
        one = stored[name].groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def review_star_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the three record sets with declared schemas and export the star to a fresh folder."""

    users = spark.read.schema(USER_SCHEMA).parquet(root + "/review_users.parquet")
    businesses = spark.read.schema(BUSINESS_SCHEMA).parquet(root + "/businesses.parquet")
    reviews = spark.read.schema(REVIEW_SCHEMA).parquet(root + "/reviews.parquet")
    return export_review_star(users, businesses, reviews, run_dir(spark, "review_star"))
