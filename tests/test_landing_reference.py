"""Landed-file loads against a plain-Python reading of the same lines."""

import csv
import re
from collections import defaultdict

import pyarrow.parquet as pq

from sparkyard.plans import landing
from tests.conftest import data_dir

_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
_QUOTING = re.compile(r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$')


def _files(sf: str, feed: str) -> dict[str, list[tuple[int, str]]]:
    table = pq.read_table(f"{data_dir(sf)}/landed_csv.parquet").to_pylist()
    files = defaultdict(list)
    for r in table:
        if f"/{feed}/" in r["file_path"]:
            files[r["file_path"]].append((r["line_no"], r["line"]))
    return {k: sorted(v) for k, v in files.items()}


def _fields(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "" or not _QUOTING.match(text):
        return None, text
    raw = re.findall(r',("(?:[^"]|"")*"|[^,"]*)', "," + text)
    values = [csv.reader([f]).__next__()[0] if f.startswith('"') else (f or None) for f in raw]
    quoted = [f.startswith('"') for f in raw]
    return list(zip(values, quoted)), text


def _int(v):
    return int(v) if v is not None and _INT.match(v) and -2**63 <= int(v) < 2**63 else None


def test_strict_session_load_matches_python(spark):
    expected = []
    for path, lines in _files("sf0.01", "user_session_channel").items():
        rows, good = [], True
        for no, line in lines[1:]:
            fields, _ = _fields(line)
            if fields is None or len(fields) != 3:
                good = False
                break
            (uid, _), (sid, _), (chan, _) = fields
            if _int(uid) is None or (sid is not None and len(sid) > 32) or (chan is not None and len(chan) > 32):
                good = False
                break
            rows.append((_int(uid), sid, chan))
        if good:
            expected += rows
    got = landing.session_raw_load(spark, data_dir("sf0.01")).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, expected))


def test_turning_movement_matches_python(spark):
    decimal = {"x", "y", "longitude", "latitude"}
    text = {"intname", "period", "time", "date", "day", "creationdate", "lastupdate", "notes"}
    names = [h.lower() for h in landing.TURNING_MOVEMENT_HEADER]
    expected = []
    for path, lines in _files("sf0.01", "turning_movement").items():
        for no, line in lines[1:]:
            fields, _ = _fields(line)
            if fields is None or len(fields) != 48:
                continue
            rec, ok = {}, True
            for name, (v, _) in zip(names, fields):
                if name in text:
                    rec[name] = v
                elif v in (None, ""):
                    rec[name] = None
                elif name in decimal:
                    ok &= bool(_DEC.match(v))
                    rec[name] = float(v) if ok else None
                else:
                    ok &= _int(v) is not None
                    rec[name] = _int(v)
            if ok:
                expected.append((rec["objectid"], rec["facilityid"], rec["intid"], rec["intname"],
                                 rec["nodeno"], rec["longitude"], rec["latitude"]))
    got = landing.turning_movement_load(spark, data_dir("sf0.01")).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, expected))
    assert len(got) > 0



def test_random_records_round_trip_through_the_splitter(spark):
    import io
    import random

    from sparkyard.sources.landed import split_records
    rng = random.Random(11)
    alphabet = ['a', 'b', ' ', ',', '"', 'é', '東', '1', '-', ';']
    records = []
    for _ in range(500):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
                  for _ in range(rng.randint(1, 5))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        records.append((fields, buf.getvalue()))
    rows = [("landing/x/1/a.csv", 1, "header")] + [
        ("landing/x/1/a.csv", i + 2, line) for i, (_, line) in enumerate(records)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = {r.line_no: (r._ok_quotes, r._vals) for r in split_records(lines).collect()}
    for i, (fields, line) in enumerate(records):
        ok, values = got[i + 2]
        assert ok, line
        # empty unquoted fields come back as NULL; the writer quotes nothing else that is empty
        expected = [None if (f == "" and not line_has_quoted_empty(line, j)) else f for j, f in enumerate(fields)]
        assert list(values) == expected, (line, values, fields)


def line_has_quoted_empty(line: str, index: int) -> bool:
    raw = re.findall(r',("(?:[^"]|"")*"|[^,"]*)', "," + line)
    return raw[index] == '""'
