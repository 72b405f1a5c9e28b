"""Street-crime CSV downloads held as lines: parse, consolidate and report.

The downloads are monthly folders of CSV files; only files whose name
ends with ``metropolitan-street.csv`` are wanted.  Line 1 of each file is
its header.  Lines are parsed as 12 comma-separated fields where a double
quoted field may hold commas; lines that do not give 12 fields, or whose
coordinates are not numbers, are set aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import read_table, run_dir
from starforge.sources.lines import list_files, read_lines, write_lines
from starforge.sources.store import TableStore

STREET_SUFFIX = "metropolitan-street.csv"
# Street CSV header columns, in file order, and their output names.
STREET_FIELDS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location",
    "lsoa_code", "lsoa_name", "crime_type", "last_outcome_category", "context",
]
# One field after a leading comma: a double-quoted run or a run without commas and quotes.
_FIELD = r',("[^"]*"|[^,"]*)'
NO_LOCATION = "No Location"
TOP_LOCATIONS = 10


def is_street_file(path) -> Column:
    """True for files whose name ends with the wanted street-crime suffix."""
    name = F.regexp_extract(path if isinstance(path, Column) else F.col(path), r"([^/]*)$", 1)
    return name.endswith(F.lit(STREET_SUFFIX))


def street_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines of the street files, each ``(file_path, line_no)`` once."""
    found = lines.filter(is_street_file("file_path") & (F.col("line_no") > 1))
    return found.dropDuplicates(["file_path", "line_no"])


def split_csv_line(line) -> Column:
    """Fields of one CSV line; quoted fields may hold commas and lose their quotes.

    NULL where the fields leave out part of the line, as a stray or unclosed quote makes them do.
    """
    line = line if isinstance(line, Column) else F.col(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    fields = F.transform(
        raw,
        lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                         F.substring(f, 2, F.length(f) - 2)).otherwise(f),
    )
    return F.when(F.array_join(raw, ",") == line, fields)


def parse_street_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records and rejected lines ``(file_path, line_no, line)`` of the street files among ``lines``."""
    return parse_lines(street_lines(lines))


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records and rejected lines of street lines without headers."""
    parsed = lines.withColumn("__f", split_csv_line("line"))
    fields = {
        name: F.when(F.get(F.col("__f"), i) != "", F.get(F.col("__f"), i))
        for i, name in enumerate(STREET_FIELDS)
    }
    lon = F.expr("try_cast(__lon AS DOUBLE)")
    lat = F.expr("try_cast(__lat AS DOUBLE)")
    typed = parsed.select(
        "file_path", "line_no", "line", F.coalesce(F.size("__f"), F.lit(0)).alias("__n"),
        *[v.alias(k) for k, v in fields.items() if k not in ("longitude", "latitude")],
        fields["longitude"].alias("__lon"), fields["latitude"].alias("__lat"),
    ).withColumns({"longitude": lon, "latitude": lat})
    ok = (
        (F.col("__n") == len(STREET_FIELDS))
        & (F.col("__lon").isNull() | F.col("longitude").isNotNull())
        & (F.col("__lat").isNull() | F.col("latitude").isNotNull())
    )
    records = typed.filter(ok).select("file_path", "line_no", *STREET_FIELDS)
    rejects = typed.filter(~ok).select("file_path", "line_no", "line")
    return records, rejects


def distinct_records(lines: DataFrame) -> DataFrame:
    """Street records counting a line repeated within one file once."""
    unique_lines = lines.dropDuplicates(["file_path", "line"])
    return parse_street_lines(unique_lines)[0]


def build_crime_monthly_counts(lines: DataFrame) -> DataFrame:
    return distinct_records(lines).groupBy("month", "crime_type").agg(
        F.count(F.lit(1)).alias("crimes")
    )


def build_crime_outcome_summary(lines: DataFrame) -> DataFrame:
    rec = distinct_records(lines).withColumn(
        "outcome", F.coalesce("last_outcome_category", F.lit("No outcome"))
    )
    counts = rec.groupBy("crime_type", "outcome").agg(F.count(F.lit(1)).alias("crimes"))
    per_type = Window.partitionBy("crime_type")
    return counts.withColumn("share", F.col("crimes") / F.sum("crimes").over(per_type))


def build_crime_area_year_change(lines: DataFrame) -> DataFrame:
    """Crimes per area in the latest twelve months of all records against the twelve before."""
    records = distinct_records(lines).filter(
        F.col("lsoa_code").isNotNull() & F.col("month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    )
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    monthly = records.groupBy("lsoa_code", number.alias("__month")).agg(F.count(F.lit(1)).alias("__n"))
    age = monthly.agg(F.max("__month")).scalar() - F.col("__month")
    aged = monthly.withColumn("__age", age).filter("__age < 24")
    latest = F.sum(F.when(F.col("__age") < 12, F.col("__n")).otherwise(0))
    previous = F.sum(F.when(F.col("__age") >= 12, F.col("__n")).otherwise(0))
    areas = aged.groupBy("lsoa_code").agg(latest.alias("crimes_latest"), previous.alias("crimes_previous"))
    change = (F.col("crimes_latest") - F.col("crimes_previous")) / F.col("crimes_previous")
    return areas.withColumn("change", F.when(F.col("crimes_previous") > 0, change))


def build_crime_location_top(lines: DataFrame, k: int = TOP_LOCATIONS) -> DataFrame:
    rec = distinct_records(lines).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & F.col("location").isNotNull() & (F.col("location") != NO_LOCATION)
    )
    counts = rec.groupBy("month", "location").agg(F.count(F.lit(1)).alias("crimes"))
    w = Window.partitionBy("month").orderBy(F.col("crimes").desc(), "location")
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k
    ).select("month", "rank", "location", "crimes")


def consolidate_street_csv(lines: DataFrame, out_dir: str, file_name: str = "street.csv") -> DataFrame:
    """Write every street line (headers dropped) into one CSV file with a single header.

    Lines are written as they are, in file path then line order, after one copy of the street header.
    An earlier file of that name is replaced.  Returns the kept lines.
    """
    headers = lines.filter(is_street_file("file_path") & (F.col("line_no") == 1))
    header = headers.agg(F.min_by("line", "file_path")).first()[0]
    kept = street_lines(lines).select("file_path", "line_no", "line")
    write_lines(kept, "line", ["file_path", "line_no"], out_dir, file_name, header)
    return kept


def load_street_files(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Load every street CSV below ``folder`` into the tables ``crime_records`` and ``crime_quarantine``.

    Returns one row per file: its path, the month folder that holds it, and how many of its lines were
    accepted and rejected.  Files with nothing but a header count too, files without any line don't.
    """
    pattern = "*" + STREET_SUFFIX
    records, rejects = parse_lines(read_lines(spark, folder, pattern).filter("line_no > 1"))
    kinds = {"records": store.write("crime_records", records), "rejected": store.write("crime_quarantine", rejects)}
    report = list_files(spark, folder, pattern).select(
        "file_path", F.nullif(F.regexp_extract("file_path", "([^/]*)/[^/]*$", 1), F.lit("")).alias("month")
    )
    for name, rows in kinds.items():
        counts = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "file_path", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return report


def crime_street_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed records; rejected lines go to a quarantine table in a fresh shared folder."""
    records, rejects = parse_street_lines(read_table(spark, root, "crime_lines"))
    rejects.write.mode("overwrite").parquet(run_dir(spark, "crime_quarantine"))
    return records


def crime_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    return build_crime_monthly_counts(read_table(spark, root, "crime_lines"))


def crime_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_crime_outcome_summary(read_table(spark, root, "crime_lines"))


def crime_location_top(spark: SparkSession, root: str) -> DataFrame:
    return build_crime_location_top(read_table(spark, root, "crime_lines"))


def crime_area_year_change(spark: SparkSession, root: str) -> DataFrame:
    return build_crime_area_year_change(read_table(spark, root, "crime_lines"))


def crime_csv_consolidation(spark: SparkSession, root: str) -> DataFrame:
    return consolidate_street_csv(read_table(spark, root, "crime_lines"), run_dir(spark, "crime_csv"))


# ----------------------------------------------- reference SQL (DuckDB dialect)

CRIME_STREET_RECORDS_SQL = """
WITH l AS (
    SELECT file_path, line_no, line,
           list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,"]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                         THEN f[2:length(f) - 1] ELSE f END) AS f
    FROM (SELECT DISTINCT file_path, line_no, line FROM crime_lines)
    WHERE regexp_extract(file_path, '([^/]*)$', 1) LIKE '%metropolitan-street.csv' AND line_no > 1
      AND array_to_string(regexp_extract_all(',' || line, ',("[^"]*"|[^,"]*)', 1), ',') = line
), t AS (
    SELECT file_path, line_no, len(f) AS n,
        nullif(f[1], '') AS crime_id, nullif(f[2], '') AS month, nullif(f[3], '') AS reported_by,
        nullif(f[4], '') AS falls_within, nullif(f[5], '') AS lon_txt, nullif(f[6], '') AS lat_txt,
        nullif(f[7], '') AS location, nullif(f[8], '') AS lsoa_code, nullif(f[9], '') AS lsoa_name,
        nullif(f[10], '') AS crime_type, nullif(f[11], '') AS last_outcome_category,
        nullif(f[12], '') AS context
    FROM l
)
SELECT file_path, line_no, crime_id, month, reported_by, falls_within,
       TRY_CAST(lon_txt AS DOUBLE) AS longitude, TRY_CAST(lat_txt AS DOUBLE) AS latitude,
       location, lsoa_code, lsoa_name, crime_type, last_outcome_category, context
FROM t
WHERE n = 12 AND (lon_txt IS NULL OR TRY_CAST(lon_txt AS DOUBLE) IS NOT NULL)
  AND (lat_txt IS NULL OR TRY_CAST(lat_txt AS DOUBLE) IS NOT NULL)
"""

_DISTINCT_RECORDS_SQL = CRIME_STREET_RECORDS_SQL.replace(
    "FROM (SELECT DISTINCT file_path, line_no, line FROM crime_lines)",
    "FROM (SELECT min(file_path) AS file_path, min(line_no) AS line_no, line"
    " FROM (SELECT DISTINCT file_path, line_no, line FROM crime_lines) GROUP BY file_path, line)",
)

CRIME_MONTHLY_COUNTS_SQL = """
SELECT month, crime_type, count(*) AS crimes FROM ({records}) GROUP BY 1, 2
""".format(records=_DISTINCT_RECORDS_SQL)

CRIME_AREA_YEAR_CHANGE_SQL = """
WITH r AS (
    SELECT lsoa_code, left(month, 4)::INT * 12 + right(month, 2)::INT AS m
    FROM ({records}) WHERE lsoa_code IS NOT NULL AND regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
), a AS (
    SELECT lsoa_code, (SELECT max(m) FROM r) - m AS age FROM r
), c AS (
    SELECT lsoa_code, count(*) FILTER (age < 12) AS crimes_latest,
           count(*) FILTER (age >= 12) AS crimes_previous
    FROM a WHERE age < 24 GROUP BY 1
)
SELECT *, CASE WHEN crimes_previous > 0
          THEN (crimes_latest - crimes_previous) / crimes_previous END AS change
FROM c
""".format(records=_DISTINCT_RECORDS_SQL)

CRIME_OUTCOME_SUMMARY_SQL = """
WITH c AS (
    SELECT crime_type, coalesce(last_outcome_category, 'No outcome') AS outcome, count(*) AS crimes
    FROM ({records}) GROUP BY 1, 2
)
SELECT crime_type, outcome, crimes, crimes / sum(crimes) OVER (PARTITION BY crime_type) AS share
FROM c
""".format(records=_DISTINCT_RECORDS_SQL)

CRIME_LOCATION_TOP_SQL = """
WITH c AS (
    SELECT month, location, count(*) AS crimes FROM ({records})
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND location IS NOT NULL
      AND location <> 'No Location'
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY crimes DESC, location) AS rank FROM c
)
SELECT month, rank::INT AS rank, location, crimes FROM r WHERE rank <= 10
""".format(records=_DISTINCT_RECORDS_SQL)

CRIME_CSV_CONSOLIDATION_SQL = """
SELECT file_path, line_no, line FROM (SELECT DISTINCT file_path, line_no, line FROM crime_lines)
WHERE regexp_extract(file_path, '([^/]*)$', 1) LIKE '%metropolitan-street.csv' AND line_no > 1
"""
