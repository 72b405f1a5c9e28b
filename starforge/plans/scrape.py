"""Stored referee web pages: follow season links and harvest referee names.

Index pages list seasons as ``option`` values inside a selector ``div``;
each value appended to the site's base address names a season page.
Season pages hold a referee table whose first row is its header.  The
crawl itself is not repeated: pages are read from the stored crawl and
links are followed with a join on the page address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import read_table, run_dir
from starforge.sources.html import option_values, table_cells

# Selector div classes of the index pages and the base address their option values extend.
INDEX_SELECTORS = {
    "seasonSelector clearfix": "https://refs-a.example.test/referees/home.sd?tourn_id=",
    "data": "https://refs-b.example.test/referees/",
}
# Columns of each kind of referee table, from the first.
REFEREE_LAYOUTS = {
    "table referee": ["name", "origin", "games", "yellow_cards", "red_cards"],
    "standard_tabelle": ["name", "born", "country", "games", "yellow_cards", "second_yellow_cards", "red_cards", "other"],
}
# The price list table id on price pages.
PRICE_TABLE_ID = "dt-container"


def build_season_link_list(pages: DataFrame, selectors: dict[str, str] = INDEX_SELECTORS) -> DataFrame:
    """One row per index page and linked url, flagged when that url is stored."""
    opts = option_values(pages, list(selectors))
    base = F.create_map(*[x for k, v in selectors.items() for x in (F.lit(k), F.lit(v))])
    links = opts.select(
        F.col("page_id").alias("index_page_id"),
        F.concat(F.element_at(base, F.col("div_class")), F.col("value")).alias("url"),
    ).distinct()
    stored = pages.select("url").distinct().withColumn("stored", F.lit(True))
    return links.join(stored, "url", "left").select(
        "index_page_id", "url", F.coalesce("stored", F.lit(False)).alias("stored")
    )


def build_referee_table_rows(pages: DataFrame, classes=tuple(REFEREE_LAYOUTS)) -> DataFrame:
    """Data cells of the first referee table of each page, header row skipped."""
    cells = table_cells(pages, "class", classes).filter(F.col("row_no") > 1)
    return cells.filter(~F.col("header")).select(
        "page_id", (F.col("row_no") - 1).cast("int").alias("row_no"), "col_no", "cell"
    )


def build_referee_name_harvest(pages: DataFrame) -> DataFrame:
    """Distinct first-column names of the referee tables on linked, stored season pages."""
    links = build_season_link_list(pages).filter("stored").select("url").distinct()
    season_pages = pages.join(links, "url", "left_semi")
    rows = build_referee_table_rows(season_pages)
    return rows.filter(F.col("col_no") == 1).select(F.col("cell").alias("referee_name")).distinct()


def build_referee_page_totals(pages: DataFrame) -> DataFrame:
    """Games and cards per referee and kind of table, over the latest stored version of each linked page.

    The kinds come from different sites that may cover the same games, so they are never added up.
    """
    links = build_season_link_list(pages).filter("stored").select("url").distinct()
    latest = pages.join(links, "url", "left_semi").groupBy("url").agg(
        F.max_by(F.struct("page_id", "html"), F.struct("fetched_at", "page_id")).alias("page")
    ).select("page.*")
    cells = table_cells(latest, "class", tuple(REFEREE_LAYOUTS)).filter((F.col("row_no") > 1) & ~F.col("header"))
    named = F.coalesce(*[F.when(F.col("value") == kind, F.get(F.array(*map(F.lit, names)), F.col("col_no") - 1)) for kind, names in REFEREE_LAYOUTS.items()])
    text = F.regexp_replace("cell", r"(?U)^\s+|\s+$", "")
    counts = ["games", "yellow_cards", "second_yellow_cards", "red_cards"]
    cell = lambda name: F.max(F.when(named == name, text))
    number = lambda name: F.coalesce(F.when(cell(name).rlike(r"^[+-]?[0-9]+$"), cell(name).try_cast("long")), F.lit(0))
    rows = cells.groupBy("page_id", "value", "row_no").agg(cell("name").alias("referee_name"), *[number(c).alias(c) for c in counts])
    people = rows.filter((F.col("referee_name") != "") & (F.lower("referee_name") != "sum"))
    return people.groupBy(F.col("value").alias("layout"), "referee_name").agg(
        F.count_distinct("page_id").alias("pages"), *[F.sum(c).alias(c) for c in counts]
    )


def build_price_table(pages: DataFrame, table_id: str = PRICE_TABLE_ID, drop_cols: int = 1) -> DataFrame:
    """Price table cells named by their header, first ``drop_cols`` columns dropped.

    Returns ``(page_id, row_no, column, value)``: header names come from
    the table's ``th`` row, data cells from the following rows.
    """
    cells = table_cells(pages, "id", [table_id])
    heads = cells.filter("header").select("page_id", "col_no", F.col("cell").alias("column"))
    data = cells.filter(~F.col("header")).withColumn(
        "row_no", F.dense_rank().over(Window.partitionBy("page_id").orderBy("row_no"))
    )
    return data.filter(F.col("col_no") > drop_cols).join(heads, ["page_id", "col_no"]).select(
        "page_id", "row_no", "column", F.col("cell").alias("value")
    )


def season_link_list(spark: SparkSession, root: str) -> DataFrame:
    return build_season_link_list(read_table(spark, root, "web_pages"))


def referee_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return build_referee_table_rows(read_table(spark, root, "web_pages"))


def referee_name_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Harvest the names and write the list to a fresh shared folder."""
    names = build_referee_name_harvest(read_table(spark, root, "web_pages"))
    path = run_dir(spark, "referee_names")
    names.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def referee_page_totals(spark: SparkSession, root: str) -> DataFrame:
    return build_referee_page_totals(read_table(spark, root, "web_pages"))


def price_table(spark: SparkSession, root: str) -> DataFrame:
    return build_price_table(read_table(spark, root, "web_pages"))
