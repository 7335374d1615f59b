"""CSV exports against Python's csv module. All files here are made up for the tests."""

import csv
import io

from pulsegrid.schemas import RAW_SAMPLE_COLUMNS
from pulsegrid.plans import samples as plans
from pulsegrid.sources import exports
from pulsegrid.sources import samples as S

KEYS = {"service": "checkout-api", "environment": "prod", "region": "NA", "metric_name": "cpu_percent", "unit": "%"}


def text_of(names, rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end, quoting=quoting)
    writer.writerow(names)
    for row in rows:
        writer.writerow([{**KEYS, **row}.get(n) for n in names])
    return out.getvalue()


ROWS = [
    {"timestamp": "2025-02-14T00:15:00Z", "metric_value": "1.5", "labels": 'note="a, b";k=v', "date": "x", "host": "h1"},
    {"timestamp": "2025-02-14T01:15:00Z", "metric_value": "2", "service": None, "labels": '"', "source_csv": "own.csv"},
    {"timestamp": "bad", "metric_value": "3"}, {"timestamp": "2025-02-14T02:00:00Z", "metric_value": "1,204.5"},
    {"timestamp": "2025-02-14T01:15:00Z", "metric_value": "2", "labels": "x" * 20000},
]
FILES = {
    1: ("metrics_1.csv", text_of(RAW_SAMPLE_COLUMNS, ROWS)),
    2: ("metrics_2.csv", text_of(["host", "unit", "metric_value", "timestamp", "region", "environment", "service", "metric_name"], ROWS, "\r\n")),
    3: ("metrics_3.csv", text_of([*reversed(RAW_SAMPLE_COLUMNS)], ROWS, "\r\n", csv.QUOTE_ALL) + "\r\n"),
    4: ("metrics_1.csv", text_of(RAW_SAMPLE_COLUMNS, ROWS[:1]).rstrip("\n")),
    5: ("empty.csv", ""), 6: ("header.csv", text_of(RAW_SAMPLE_COLUMNS, [])),
    7: ("value.csv", text_of(["timestamp", *KEYS, "value"], ROWS)), 8: ("null.csv", None), 9: ("blank.csv", "\n\r\n"),
    10: ("short.csv", "timestamp,service,environment,region,metric_name,metric_value,unit,labels\n2025-02-14T00:15:00Z,a,b,c,d,1\n"),
}


def expected(name, content):
    rows = [r for r in csv.reader(io.StringIO(content or "")) if r]
    header = rows[0] if rows else []
    if any(c not in header for c in exports.REQUIRED_COLUMNS):
        return []
    out = []
    for row in rows[1:]:
        fields = dict(zip(header, row))
        out.append(tuple(name if c == "source_csv" and c not in header else fields.get(c) or None for c in RAW_SAMPLE_COLUMNS))
    return out


def test_delivered_files_are_read_by_their_own_headers(spark):
    files = spark.createDataFrame([(i, n, c) for i, (n, c) in FILES.items()], "file_id bigint, file_name string, content string")
    got = {}
    for row in exports.delivered_samples(files).collect():
        got.setdefault(row.file_id, []).append((row.line_number, tuple(row[c] for c in RAW_SAMPLE_COLUMNS)))
    for i, (name, content) in FILES.items():
        assert [values for _, values in sorted(got.get(i, []))] == expected(name, content)
    report = {r.file_id: (r.missing, r.lines) for r in exports.file_report(files).collect()}
    assert report[7] == ("metric_value", 5) and report[1] == ("", 5) and report[6] == ("", 0)
    assert report[5] == report[8] == report[9] == (",".join(exports.REQUIRED_COLUMNS), 0)


def test_scan_stores_what_it_drops(spark, scratch):
    files = spark.createDataFrame([(i, n, c) for i, (n, c) in FILES.items()], "file_id bigint, file_name string, content string")
    files.write.parquet(f"{scratch}/export_files.parquet")
    clean = plans.csv_scan(spark, scratch)
    assert clean.columns == ["file_id", *S.CLEAN_COLUMNS]
    raw = S.bind_raw(exports.delivered_samples(files))
    assert clean.drop("file_id").exceptAll(S.clean_samples(raw)).count() == 0
    assert clean.count() + S.quarantine_samples(raw).count() == raw.count()
    assert {r.file_id for r in clean.select("file_id").distinct().collect()} == {1, 2, 3, 4, 10}
    assert {r.source_csv for r in clean.where("file_id = 1").collect()} == {None, "own.csv"}
    assert {r.labels for r in clean.where("file_id = 2").collect()} == {""}


def test_a_folder_of_exports_with_different_headers(spark, scratch):
    for i, (name, content) in FILES.items():
        with open(f"{scratch}/{i}-{name}", "w", newline="") as file:
            file.write(content or "")
    got = sorted(map(tuple, exports.read_csv_samples(spark, scratch).collect()), key=str)
    wanted = [row for i, (name, content) in FILES.items() for row in expected(f"{i}-{name}", content)]
    assert got == sorted(wanted, key=str)
