"""Report sinks: CSV with header and column order; per-server merge worklists (rows made up)."""

from __future__ import annotations

import csv
import glob
import os

from shelfmark.sources.export import WORKLIST_HEADER, report_export, worklist_export


def test_worklist_files(spark, tmp_path):
    links = spark.createDataFrame([
        (2, "https://staff.a/x?authid=1&authid=5", 9, "Франко Іван", "Franko Ivan"),
        (2, "https://staff.a/x?authid=1&authid=3", 9, "Франко Іван", "Франко І."),
        (2, "https://staff.a/x?authid=1&authid=3", 9, "Франко Іван", "Франко І."),
        (4, "https://staff.b/x?authid=7&authid=8", 2, "Леся", "Леся Українка"),
    ], "server_id int, url string, cluster_id long, kept_name string, other_name string")
    out = str(tmp_path / "worklists")
    worklist_export(links, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "server_id=*")))
    assert folders == ["server_id=2", "server_id=4"]
    files = [f for f in glob.glob(os.path.join(out, "server_id=2", "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines == [
        WORKLIST_HEADER,
        "https://staff.a/x?authid=1&authid=3\t9\tФранко Іван\tФранко І.",
        "https://staff.a/x?authid=1&authid=5\t9\tФранко Іван\tFranko Ivan",
    ]


def test_report_csv(spark, tmp_path):
    report = spark.createDataFrame([("Франко І.", None, 'say "hi", ok'), ("B", "701", "")],
                                   "Author string, Field string, author string")
    out = str(tmp_path / "report")
    report_export(report, out)
    rows = []
    for f in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(f, encoding="utf-8", newline="") as fh:
            rows.extend(list(csv.reader(fh)))
    header = rows[0]
    assert header == ["Author", "Field", "author"]
    body = sorted(r for r in rows if r != header)
    assert body == sorted([["Франко І.", "", 'say "hi", ok'], ["B", "701", ""]])
