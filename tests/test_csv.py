"""CSV export lines, CSV files and the round trip of written CSV."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from helpers import assert_same, bag
from usagelens.plans import ingest, jobs
from usagelens.sources import csv as csv_io
from usagelens.sources import csv_lines
from usagelens.sources.tables import read_csv_lines
from usagelens.schemas import ACTIVITY_SCHEMA

UTC = dt.timezone.utc
TYPES = ["ts", "int", "str", "str", "int", "int", "int", "int"]


def _cells(text: str) -> list[str]:
    """Split on commas outside double quotes, reading the line left to right."""
    cells, cur, i, n = [], "", 0, len(text)
    start = True
    while i <= n:
        if i == n:
            cells.append(cur)
            break
        ch = text[i]
        if start and ch == '"':
            j, inner, closed = i + 1, "", False
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    inner, j = inner + '"', j + 2
                elif text[j] == '"':
                    closed = True
                    j += 1
                    break
                else:
                    inner, j = inner + text[j], j + 1
            if closed and (j == n or text[j] == ","):
                cells.append(inner)
                cur, i, start = "", j + 1, True
                if j == n:
                    break
                continue
        if ch == ",":
            cells.append(cur)
            cur, start = "", True
        else:
            cur, start = cur + ch, False
        i += 1
    return cells


def _value(cell: str, kind: str):
    if cell == "":
        return None, True
    if kind == "int":
        if re.fullmatch(r"-?[0-9]+", cell) and -2**31 <= int(cell) < 2**31:
            return int(cell), True
        return None, False
    if kind == "ts":
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?",
                         cell)
        if not m or (cell[10] == " ") != (m.group(7) is None):
            return None, False
        try:
            t = dt.datetime(*[int(g) for g in m.groups()[:6]])
        except ValueError:
            return None, False
        zone = m.group(7)
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return t, True
    return cell, True


def brute_force(rows):
    """Per data line: (line_id, eight values, good?)."""
    out = []
    for line_id, _, line_no, line in rows:
        content = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or content == "":
            continue
        cells = _cells(content)
        values, ok = [], len(cells) == 8
        for i, kind in enumerate(TYPES):
            v, valid = _value(cells[i], kind) if i < len(cells) else (None, True)
            values.append(v)
            ok = ok and valid
        out.append((line_id, *values, ok))
    return out


def _utc(rows):
    fixed = []
    for r in rows:
        ts = r[1].astimezone(UTC).replace(tzinfo=None) if r[1] is not None else None
        fixed.append((r[0], ts, *r[2:]))
    return fixed


# Made-up export lines exercising quoting, padding and malformed cells.
ODD_LINES = [
    "timestamp,user_id,age_gender,application,time_spent,times_opened,x,y",
    "2025-10-03 14:00:00,1,34-F,\"Quibble, Chat\",10,1,0,0",
    "2025-10-03T14:00:00Z,2,34-F,App,10,1,0,0\r",
    "2025-10-03T16:00:00+02:00,3,34-F,\"say \"\"hi\"\"\",10,1,0,0",
    "03/10/2025 14:00,4,34-F,App,10,1,0,0",
    "2025-10-03 14:00:00, 42,34-F,App,1e3,12.5,n/a,-",
    "2025-10-03 14:00:00,5,34-F",
    "2025-10-03 14:00:00,6,34-F,App,1,2,3,4,extra",
    ",,,,,,,",
    "",
    "junk line without commas",
    "2025-02-30 10:00:00,7,34-F,App,1,2,3,4",
    "2025-10-03 14:00:00,99999999999,34-F,App,-1,2,3,4",
]


def _odd_lines(spark):
    rows = [(i + 1, "made_up.csv", i + 1, t) for i, t in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


@pytest.mark.parametrize("source", ["made_up", "sf0.001", "odd"])
def test_line_parsing_matches_a_plain_python_parser(spark, data_root, source):
    lines = (_odd_lines(spark) if source == "made_up"
             else read_csv_lines(spark, f"{data_root}/{source}"))
    expected = brute_force([tuple(r) for r in lines.collect()])
    lenient = _utc([tuple(r) for r in csv_lines.parse_lenient(lines).collect()])
    strict = _utc([tuple(r) for r in csv_lines.parse_strict(lines).collect()])
    want_lenient = [r[:9] for r in expected]
    good = [r for r in expected if r[9]]
    want_strict = [r[:9] for r in good]
    assert_same(bag(lenient), bag(want_lenient))
    assert_same(bag(strict), bag(want_strict))
    counts = csv_lines.line_counts(lines).first()
    assert counts["good"] == len(good)
    assert counts["bad"] == len(expected) - len(good)
    assert counts["read"] == lines.count()
    assert counts["read"] == counts["good"] + counts["bad"] + counts["skipped"]


def test_made_up_lines_give_the_expected_verdicts(spark):
    lines = _odd_lines(spark)
    good = {r.line_id for r in csv_lines.parse_strict(lines).collect()}
    assert good == {2, 3, 4, 9}
    reasons = {r.line_id: r.reason for r in csv_lines.quarantined(lines).collect()}
    assert reasons[5] == "invalid timestamp"
    assert reasons[6] == "invalid user_id"
    assert reasons[7].startswith("expected 8 cells")
    assert reasons[12] == "invalid timestamp"
    parsed = {r.line_id: r for r in csv_lines.parse_lenient(lines).collect()}
    assert parsed[2].application == "Quibble, Chat"
    assert parsed[4].application == 'say "hi"'
    assert parsed[4].timestamp == parsed[3].timestamp
    assert parsed[11].timestamp is None and parsed[11].user_id is None


def test_quoted_cells_may_have_any_length(spark):
    # Made-up line with a very long quoted application name.
    name = 'a, ""b"" ' * 25_000
    lines = spark.createDataFrame(
        [(1, "f", 2, f'2025-10-03 14:00:00,7,34-F,"{name}",10,1,0,0')],
        "line_id bigint, file_name string, line_no int, line string")
    for parsed in (csv_lines.parse_lenient(lines), csv_lines.parse_strict(lines)):
        assert parsed.first()["application"] == name.replace('""', '"')


def test_ingest_writes_activity_quarantine_and_counts(spark, scratch):
    lines = _odd_lines(spark)
    ingest.ingest_lines(lines, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/activity").count() == 4
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 7
    counts = spark.read.parquet(f"{scratch}/out/counts").first()
    assert (counts["read"], counts["good"], counts["bad"], counts["skipped"]) == (13, 4, 7, 2)


def test_csv_files_bind_columns_by_position(spark, scratch):
    path = f"{scratch}/lenient.csv"
    with open(path, "w") as f:
        f.write("a,b\nzz,y\n3\n4,w,extra\n")
    df = spark.read.schema("n int, m string").option("header", True).csv(path)
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [(None, "y"), (3, None), (4, "w")], key=str)
    cats = f"{scratch}/cats.csv"
    with open(cats, "w") as f:
        f.write("name,kind\nChess,games\nMaps,\nRadio,music\n")
    got = csv_io.read_categories_csv(spark, cats)
    assert got.columns == ["application", "category"]
    assert sorted(map(tuple, got.collect())) == [("Chess", "games"), ("Maps", None), ("Radio", "music")]


def test_activity_csv_round_trip_is_exact(spark, scratch):
    t = dt.datetime(2025, 10, 3, 14, 0, 0, 123456, tzinfo=UTC)
    # Made-up rows with the values that CSV tends to mangle.
    rows = [(t, 1, "", "a,b", 1, 2, 3, 4), (t, None, None, 'q"uote', None, 0, 0, 0),
            (None, 3, "  padded  ", "Fêtara", -1, 2, 3, 4), (t, 4, "x", "line\nbreak", 1, 1, 1, 1),
            (t, 5, "25-M", "x" * 1500, 2147483647, 0, 0, 0)]
    df = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
    csv_io.write_activity_csv(df, f"{scratch}/out")
    csv_io.write_activity_csv(df, f"{scratch}/out")
    back = csv_io.read_round_trip_csv(spark, f"{scratch}/out")
    assert bag(back.collect()) == bag(df.collect())


def test_sink_csv_job_round_trips_the_activity(spark, small_dir):
    assert bag(jobs.sink_csv(spark, small_dir).collect()) == bag(
        jobs.union_shards(spark, small_dir).collect())


def test_inferred_read_of_the_exports(spark, small_dir):
    df = jobs.scan_csv_inferred(spark, small_dir)
    assert len(df.columns) >= 8
    assert df.count() == jobs.scan_activity_csv(spark, small_dir).count()
