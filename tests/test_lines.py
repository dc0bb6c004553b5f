"""Line parsing, row rules, duplicate keys and typed observations on made-up lines.

The expected values come from a plain-Python restatement of the rules, run over
the same small rows, odd ones included.
"""

from __future__ import annotations

import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

from regkit.operators import rows as R
from regkit.operators.deliveries import usable_profile
from regkit.sources.delivery_lines import parse_delivery_lines

EPOCH = datetime.date(1970, 1, 1)


def _doc(temporality, data_type):
    return json.dumps(
        {
            "temporalityType": temporality,
            "sensitivityLevel": "INTERNAL",
            "populationDescription": [{"languageCode": "no", "value": "Alle"}],
            "identifierVariables": [{"unitType": "PERSON"}],
            "measureVariables": [{"name": [{"languageCode": "no", "value": "M"}], "dataType": data_type, "valueDomain": {}}],
        }
    )


DELIVERIES = [
    (1, "s", "FIXED_DS", "ADD", _doc("FIXED", "STRING")),
    (2, "s", "STATUS_DS", "ADD", _doc("STATUS", "LONG")),
    (3, "s", "ACC_DS", "ADD", _doc("ACCUMULATED", "DOUBLE")),
    (4, "s", "EVENT_DS", "ADD", _doc("EVENT", "DATE")),
    (5, "s", "LOWER", "ADD", _doc("status", "LONG")),
    (6, "s", "TRUNC", "ADD", '{"temporalityType": "STATUS", "measureVar'),
]

LINES = [
    (1, 1, "00012345678;A;;2020-01-01;"),
    (1, 2, "00012345678;B;;2020-01-01;"),  # repeated FIXED key on another line
    (1, 3, "00012345679;C;2019-01-01;2020-01-01;"),  # FIXED with a start
    (1, 4, " 0001;x;;2019-02-30;"),  # impossible stop date
    (1, 5, "0002;x;;1870-01-01;"),  # before the 16-bit range
    (1, 6, "0003;x;;2020-01-01"),  # trailing separator lost
    (1, 7, "0004;x;;2020-01-01;;"),  # extra field
    (1, 8, ";x;;2020-01-01;"),
    (1, 9, "0005;;;2020-01-01;"),
    (2, 1, "p1;12;2020-01-01;2020-01-01;"),
    (2, 1, "p1;12;2020-01-01;2020-01-01;"),  # loaded twice
    (2, 2, "p1;12,5;2021-01-01;2021-01-01;"),
    (2, 3, "p2;99999999999999999999;2020-01-01;2020-01-01;"),
    (2, 4, "p2;-7;2020-01-01;2020-01-01;"),
    (2, 7, "p4;5;2020-01-01;2020-01-02;"),  # STATUS start and stop differ
    (2, 5, "p3;1x;20200101;20200101;"),
    (2, 6, "p1;3;2020-01-01;2020-01-01;"),  # same key as line 1
    (3, 1, "h1;12.5;2020-01-01;2020-12-31;"),
    (3, 2, "h1;12.;2020-01-01;2020-12-31;"),
    (3, 3, "h2;-0.25;2020-01-01;2019-12-31;"),
    (3, 4, "h3;7;2059-09-18;2059-12-31;"),
    (4, 1, "v1;2020-02-29;2020-01-01;;"),
    (4, 2, "v1;2021-02-29;2020-06-01;2020-05-01;"),
    (4, 3, "v2;2020-01-01;;2020-01-01;"),
    (4, 4, "v3;2020-01-01;2020-01-01T10:00;;"),
    (5, 1, "q;1;2020-01-01;2020-01-01;"),
    (6, 1, "q;1;2020-01-01;2020-01-01;"),
    (7, 1, "no delivery;1;2020-01-01;2020-01-01;"),
]

TYPES = {1: ("FIXED", "STRING"), 2: ("STATUS", "LONG"), 3: ("ACCUMULATED", "DOUBLE"), 4: ("EVENT", "DATE")}


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def _fields(line):
    parts = line.split(";")
    if len(parts) != 5 or parts[4] != "":
        return None
    return [p if p != "" else None for p in parts[:4]]


def python_rules(line, temporality, data_type):
    fields = _fields(line)
    if fields is None:
        return ["malformed"]
    unit, value, start, stop = fields
    out = []
    if unit is None:
        out.append("empty_id")
    if value is None:
        out.append("empty_value")
    else:
        ok = {
            "LONG": bool(re.fullmatch(r"-?[0-9]+", value)) and -(2**63) <= int(value) < 2**63 if re.fullmatch(r"-?[0-9]+", value) else False,
            "DOUBLE": bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)),
            "DATE": _date(value) is not None,
            "STRING": True,
        }[data_type]
        if not ok:
            out.append("bad_value")
    s, t = _date(start), _date(stop)
    bad_date = (start is not None and s is None) or (stop is not None and t is None)
    if bad_date:
        out.append("bad_date")
    lo, hi = datetime.date(1880, 4, 14), datetime.date(2059, 9, 18)
    if any(d is not None and not lo <= d <= hi for d in (s, t)):
        out.append("date_range")
    if not bad_date:
        shape = {
            "FIXED": s is None and t is not None,
            "STATUS": s is not None and t is not None and s == t,
            "ACCUMULATED": s is not None and t is not None and t >= s,
            "EVENT": s is not None and (t is None or t >= s),
        }[temporality]
        if not shape:
            out.append("shape")
    return out


@pytest.fixture()
def tables(spark):
    deliveries = spark.createDataFrame(DELIVERIES, "job_id bigint, store string, dataset string, operation string, doc string")
    lines = spark.createDataFrame(LINES, "job_id bigint, line_no bigint, line string")
    return deliveries, lines


def test_parse_keeps_text_and_marks_malformed(tables):
    _, lines = tables
    got = {(r.job_id, r.line_no): r for r in parse_delivery_lines(lines).collect()}
    assert len(got) == len({(j, n) for j, n, _ in LINES})
    for job_id, line_no, line in LINES:
        row = got[(job_id, line_no)]
        fields = _fields(line)
        assert row.malformed == (fields is None)
        assert [row.unit_id, row.value, row.start, row.stop] == (fields or [None] * 4)
    assert got[(1, 4)].unit_id == " 0001"


def test_usable_deliveries(tables):
    deliveries, _ = tables
    assert {r.job_id for r in usable_profile(deliveries).collect()} == {1, 2, 3, 4}


def test_row_rules_match_python(tables):
    deliveries, lines = tables
    got = {(r.job_id, r.line_no, r.rule) for r in R.check_delivery_rows(lines, usable_profile(deliveries)).collect()}
    want = set()
    for job_id, line_no, line in LINES:
        if job_id in TYPES:
            for rule in python_rules(line, *TYPES[job_id]):
                want.add((job_id, line_no, rule))
    assert got == want


def test_duplicate_keys(tables):
    deliveries, lines = tables
    got = {tuple(r) for r in R.find_duplicate_keys(lines, usable_profile(deliveries)).collect()}
    keys: dict[tuple, set] = {}
    for job_id, line_no, line in LINES:
        fields = _fields(line)
        if job_id in TYPES and fields is not None and fields[0] is not None:
            start = None if TYPES[job_id][0] == "FIXED" else fields[2]
            keys.setdefault((job_id, fields[0], start), set()).add(line_no)
    want = {(*k, len(v)) for k, v in keys.items() if len(v) >= 2}
    assert (1, "00012345678", None, 2) in want and (2, "p1", "2020-01-01", 2) in want
    assert got == want


def test_normalized_observations_are_the_clean_lines(tables):
    deliveries, lines = tables
    obs = R.normalize_observations(lines, usable_profile(deliveries)).collect()
    clean = {
        (j, n)
        for j, n, line in LINES
        if j in TYPES and not python_rules(line, *TYPES[j])
    }
    assert {(r.job_id, r.line_no) for r in obs} == clean
    by_key = {(r.job_id, r.line_no): r for r in obs}
    assert by_key[(2, 4)].value_long == -7 and by_key[(2, 4)].value_double is None
    assert by_key[(3, 1)].value_double == 12.5 and by_key[(3, 1)].start_year == "2020"
    assert by_key[(4, 1)].value_date == (datetime.date(2020, 2, 29) - EPOCH).days
    assert by_key[(4, 1)].stop_epoch_days is None and by_key[(4, 1)].start_year is None
    assert by_key[(1, 1)].start_epoch_days is None
    assert by_key[(1, 1)].stop_epoch_days == (datetime.date(2020, 1, 1) - EPOCH).days


def test_epoch_days_ignores_time_and_handles_negative(spark):
    from regkit.functions.dates import epoch_days

    df = spark.createDataFrame(
        [("1969-12-31",), ("1900-01-01",), ("2020-01-01T10:00:00+02:00",), ("2019-02-30",), ("2020",), (None,)], "s string"
    )
    got = [r.d for r in df.select(epoch_days(F.col("s")).alias("d")).collect()]
    assert got == [-1, -25567, 18262, None, None, None]


def test_conform_schema_narrows_and_raises_on_overflow(spark):
    df = spark.createDataFrame([(1, 2, 2020)], "start_epoch_days int, stop_epoch_days int, start_year int")
    out = R.conform_schema(df)
    assert dict(out.dtypes) == {"start_epoch_days": "smallint", "stop_epoch_days": "smallint", "start_year": "string"}
    big = spark.createDataFrame([(40000, 1)], "start_epoch_days int, stop_epoch_days int")
    with pytest.raises(Exception):
        R.conform_schema(big).collect()


def test_each_line_is_split_once_for_all_its_fields(tables):
    deliveries, lines = tables
    clean = R.normalize_observations(lines, usable_profile(deliveries), deduplicated=True)
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
