"""HTML scanners and the scrape jobs on small pages written for the test (made up)."""

from __future__ import annotations

from starforge.plans.scrape import (
    build_price_table, build_referee_name_harvest, build_referee_page_totals, build_referee_table_rows,
    build_season_link_list,
)

BASE_A = "https://refs-a.example.test/referees/home.sd?tourn_id="

INDEX = (
    '<html><body><div class="seasonSelector clearfix"><select>'
    '<option value="1">One</option><option value="2">Two</option></select></div>'
    '<div class="seasonSelector"><option value="9">wrong class</option></div></body></html>'
)
SEASON = (
    '<table class="table referee"><tr><th>Referee Name</th><th>Origin</th></tr>'
    '<tr><td><a href="/r/1">Ann Lee</a> </td><td>X</td></tr>'
    '<tr><td>Bo <b>Dee</b></td><td>Y</td></tr></table>'
    '<table class="table referee"><tr><th>h</th></tr><tr><td>Second table</td></tr></table>'
)
NO_TABLE = "<html><body><p>nothing here</p></body></html>"


def pages(spark):
    return spark.createDataFrame(
        [(1, "https://refs-a.example.test/index", INDEX), (2, BASE_A + "1", SEASON),
         (3, BASE_A + "3", NO_TABLE)],
        "page_id long, url string, html string",
    )


def test_season_links(spark):
    got = sorted(tuple(r) for r in build_season_link_list(pages(spark)).collect())
    assert got == [(1, BASE_A + "1", True), (1, BASE_A + "2", False)]


def test_table_rows_keep_nested_text_untrimmed(spark):
    got = sorted(tuple(r) for r in build_referee_table_rows(pages(spark)).collect())
    assert got == [(2, 1, 1, "Ann Lee "), (2, 1, 2, "X"), (2, 2, 1, "Bo Dee"), (2, 2, 2, "Y")]


def test_harvest_follows_stored_links_only(spark):
    got = sorted(r.referee_name for r in build_referee_name_harvest(pages(spark)).collect())
    assert got == ["Ann Lee ", "Bo Dee"]


def test_referee_totals_use_the_latest_page_and_keep_layouts_apart(spark):
    index = '<div class="seasonSelector clearfix"><option value="1"></option></div><div class="data"><option value="x"></option></div>'
    row = lambda *cells: "<tr>{}</tr>".format("".join("<td>{}</td>".format(c) for c in cells))
    table = lambda kind, *rows: '<table class="{}"><tr><th>h</th></tr>{}</table>'.format(kind, "".join(rows))
    a = table("table referee", row("Ann Lee ", "X", 3, " 4 ", "-"), row("Ann Lee", "X", 2, 1, 1), row("SUM", "", 5, 5, 1), row(" ", "", 1, 1, 1))
    b = table("standard_tabelle", row("Ann Lee", 1970, "X", 10, 20, 2, 1, 9), row("Émile", 1980, "Y", "n/a", 7))
    other = "https://refs-b.example.test/referees/x"
    stored = [
        (1, "https://refs-a.example.test/i", "2024-01-01", index), (2, BASE_A + "1", "2024-01-02", b), (3, BASE_A + "1", "2024-01-03", b),
        (4, BASE_A + "1", "2024-01-03", a), (5, other, "2024-01-01", b), (6, "https://refs-b.example.test/referees/unlinked", "2024-01-01", b),
    ]
    df = spark.createDataFrame(stored, "page_id long, url string, fetched_at string, html string")
    got = {tuple(r) for r in build_referee_page_totals(df).collect()}
    assert got == {("table referee", "Ann Lee", 1, 5, 5, 0, 1), ("standard_tabelle", "Ann Lee", 1, 10, 20, 2, 1), ("standard_tabelle", "Émile", 1, 0, 7, 0, 0)}


def test_price_cells_are_named_by_their_header(spark):
    table = '<table id="dt-container"><thead><tr><th>#</th><th>Item</th><th>Price</th></tr></thead><tbody>{}</tbody></table>'
    rows = "<tr><td>1</td><td><b>Tea</b> pot</td><td>3.50</td></tr><tr><td>2</td><td>Cup</td><td></td></tr>"
    df = spark.createDataFrame([(7, table.format(rows)), (8, NO_TABLE)], "page_id long, html string")
    got = sorted(tuple(r) for r in build_price_table(df).collect())
    assert got == [(7, 1, "Item", "Tea pot"), (7, 1, "Price", "3.50"), (7, 2, "Item", "Cup"), (7, 2, "Price", "")]
