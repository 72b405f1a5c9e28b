"""Street-crime files read from a folder tree and written as one export; all lines are made up."""

from __future__ import annotations

from starforge.plans.crime import consolidate_street_csv, load_street_files
from starforge.sources.lines import read_lines
from starforge.sources.store import TableStore

HEADER = "Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,LSOA name,Crime type,Last outcome category,Context"
GOOD = "x,2020-01,M,M,-0.1,51.5,Here,E1,Area,Theft,None,"


def write(folder, path: str, text: str) -> None:
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_bytes(text.encode())


def test_every_street_file_of_a_tree_is_loaded_and_reported(spark, tmp_path):
    files = tmp_path / "a b+c%20é"
    name = "-metropolitan-street.csv"
    write(files, "d/2020-01/2020-01" + name, "\n".join([HEADER, GOOD, GOOD, "broken", "", GOOD]) + "\n")
    write(files, "d/e/f 1/2020-02" + name, HEADER + "\r\n" + GOOD + "\r\n")
    write(files, "top" + name, HEADER)
    write(files, "d/2020-01/empty" + name, "")
    write(files, "d/2020-01/2020-01-northvale-street.csv", HEADER + "\n" + GOOD)
    store = TableStore(spark, str(tmp_path / "store"))
    report = {tuple(r) for r in load_street_files(spark, str(files), store).collect()}
    assert report == {
        ("d/2020-01/2020-01" + name, "2020-01", 3, 2), ("d/e/f 1/2020-02" + name, "f 1", 1, 0),
        ("top" + name, None, 0, 0),
    }
    assert sorted((r.line_no, r.line) for r in store.read("crime_quarantine").collect()) == [(4, "broken"), (5, "")]
    assert {(r.line_no, r.longitude, r.context) for r in store.read("crime_records").collect()} == {(n, -0.1, None) for n in (2, 3, 6)}


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, tmp_path):
    lines = {name: ["{} {} {}".format(name, i, "x" * (i % 97)) for i in range(4000)] for name in ("a.txt", "b.txt")}
    for name, own in lines.items():
        write(tmp_path, name, "\n".join(own))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_lines(spark, str(tmp_path), "*.txt")
        assert rows.rdd.getNumPartitions() > 1
        got = sorted(tuple(r) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(name, i, line) for name in sorted(lines) for i, line in enumerate(lines[name], 1)]


def test_the_export_is_one_ordered_file_with_one_header(spark, tmp_path):
    paths = ["d/2020-0{}/2020-0{}-metropolitan-street.csv".format(m, m) for m in (1, 2, 3)]
    rows = [(p, n, HEADER if n == 1 else "{} line {}, \"kept\" ".format(p, n)) for p in paths for n in range(1, 60)]
    other = [("d/other.csv", 2, "left out")]
    lines = spark.createDataFrame(rows[::-1] + other + rows[5:9], "file_path string, line_no int, line string").repartition(5)
    for _ in range(2):  # the second export replaces the first
        kept = consolidate_street_csv(lines, str(tmp_path))
    assert kept.count() == 3 * 58
    text = (tmp_path / "street.csv").read_text().split("\n")
    assert text == [HEADER, *(line for _, n, line in rows if n > 1), ""]
    assert {p.name for p in tmp_path.iterdir() if not p.name.startswith(".")} == {"street.csv"}
