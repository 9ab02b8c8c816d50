"""The trend job from CSV files to a stored result, and the report on that result."""

import pytest

from helpers import bag
from usagelens.operators import reports
from usagelens.plans import trends
from usagelens.sources import csv, csv_lines, storage

# Made-up exports: other header names, CRLF, a quoted comma, bad cells, a short and a blank line.
FIRST = ('when,who,age_sexe,app,secs,opens,notes,opens_after\r\n'
         '2025-10-07 09:00:00,51,41-F,"Maps, offline",120,2,1,1\r\n'
         '2025-10-07 09:00:00,52,41-F,"Maps, offline",abc,2,1,1\r\n'
         '\n'
         '2025-10-08T09:00:00Z,51,41-F,Quiz,40\n')
SECOND = ('timestamp,user_id,age_gender,application,a,b,c,d\n'
          '2025-10-07 09:00:00,53,41-F,"Maps, offline",60,1,0,0\n')
LOOKUP = 'application,category\n"Maps, offline",Travel\nQuiz,""\n'


def test_from_csv_files_to_stored_result_and_report(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    (exports / "a.csv").write_text(FIRST, newline="")
    (exports / "b.csv").write_text(SECOND, newline="")
    lookup = tmp_path / "lookup.csv"
    lookup.write_text(LOOKUP)
    target = str(tmp_path / "result")

    result = trends.usage_trends_from_csv(spark, str(exports), str(lookup), target)
    found = {(str(r.timestamp), r.criterion, r.variable): r.value for r in result.collect()}
    assert found == {
        ("2025-10-07", "age", "35-45 ans"): 90.0, ("2025-10-08", "age", "35-45 ans"): 40.0,
        ("2025-10-07", "gender", "F"): 90.0, ("2025-10-08", "gender", "F"): 40.0,
        ("2025-10-07", "category", "Travel"): 90.0, ("2025-10-08", "category", ""): 40.0}

    with pytest.raises(storage.OutputExistsError):
        trends.usage_trends_from_csv(spark, str(exports), str(lookup), target)

    counts = reports.age_band_counts(trends.read_trends(spark, target)).collect()
    assert [tuple(r) for r in counts] == [("35-45 ans", 2)]


# Made-up lines: blank ones, control characters, open quotes, carriage returns.
ODD_LINES = ["", "   ", " \r", "2025-10-07 09:00:00,1,41-F,a\u0001b,1,2,3,4", "2025-10-07 09:00:00,2,41-F,\"open,1,2,3,4",
             "2025-10-07 09:00:00,3,41-F,\u2028x,1,2,3,4\r", "2025-10-07 09:00:00,4,41-F,mid\rdle,1,2,3,4", ",,,,,,,", "\ufeff"]


@pytest.mark.parametrize("part_bytes", ["128m", "60"])
def test_odd_lines_of_files_are_those_of_the_table(spark, tmp_path, part_bytes):
    files = {"a.csv": ["head", *ODD_LINES], "b.csv": ["", *ODD_LINES], "c.csv": ["head"], "d.csv": []}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines), newline="")
    table = spark.createDataFrame([(i, name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)],
                                  "line_id long, file_name string, line_no int, line string")
    want = bag(csv_lines.parse_lenient(table).drop("line_id").collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        lines = csv.read_export_lines(spark, str(tmp_path))
        assert lines.count() == 2 * len(ODD_LINES)
        assert bag(csv_lines.parse_export_lines(lines).collect()) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
