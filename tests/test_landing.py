import datetime as dt

import pytest

from sparkyard.plans import landing
from sparkyard.sinks.store import TableStore
from sparkyard.sources.landed import Field, good_and_rejects, parse_records
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (landing.line_count, landing.LINE_COUNT_SQL),
    (landing.churn_files_load, landing.CHURN_FILES_LOAD_SQL),
    (landing.session_times_tolerant_load, landing.SESSION_TIMES_TOLERANT_LOAD_SQL),
    (landing.turning_movement_load, landing.TURNING_MOVEMENT_LOAD_SQL),
    (landing.session_raw_load, landing.SESSION_RAW_LOAD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, data_dir(sf)), sql, data_dir(sf))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_tolerant_csv_rules(spark):
    path = "landing/t/1/a.csv"
    lines = _lines(spark, [(path, 1, "a,b"), (path, 2, "1,x"), (path, 3, "bad,q"), (path, 4, "4"),
                           (path, 5, ""), (path, 6, '"7","say ""hi"", ok"\r'), (path, 7, '8,"open')])
    fields = [Field("a", "int", required=True), Field("b")]
    parsed = parse_records(lines, fields)
    good, rejects = good_and_rejects(parsed, fields)
    assert sorted(tuple(r) for r in good.collect()) == [(1, "x"), (7, 'say "hi", ok')]
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {3: "bad a", 4: "expected 2 fields, got 1", 5: "blank line", 7: "malformed quoting"}
    # selecting one column must not let a bad row through
    assert sorted(r.b for r in good.select("b").collect()) == ['say "hi", ok', "x"]


def test_quoted_empty_is_text(spark):
    path = "landing/user_session_channel/1/a.csv"
    lines = _lines(spark, [(path, 1, "userId,sessionId,channel"), (path, 2, '5,"",'),
                           (path, 3, "6,s," + "c" * 33)])
    parsed = parse_records(lines, landing.USER_SESSION_CHANNEL_FIELDS)
    good, rejects = good_and_rejects(parsed, landing.USER_SESSION_CHANNEL_FIELDS)
    assert [tuple(r) for r in good.collect()] == [(5, "", None)]
    assert [r.reason for r in rejects.collect()] == ["channel longer than 32"]


def test_timestamp_fraction_limits(spark):
    path = "landing/session_timestamp/1/a.csv"
    lines = _lines(spark, [(path, 1, "sessionId,ts"), (path, 2, "a,2024-01-02 03:04:05.123456"),
                           (path, 3, "b,2024-01-02 03:04:05.1234567"), (path, 4, "c,"),
                           (path, 5, "d,2024-02-30 00:00:00")])
    good, rejects = good_and_rejects(parse_records(lines, landing.SESSION_TIMESTAMP_FIELDS),
                                     landing.SESSION_TIMESTAMP_FIELDS)
    assert sorted((r.sessionId, r.ts) for r in good.collect()) == [
        ("a", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)), ("c", None)]
    assert sorted(r.line_no for r in rejects.collect()) == [3, 5]


def test_strict_session_load_rerun_adds_nothing(spark):
    d = data_dir("sf0.01")
    store = TableStore.fresh(spark, "raw-sessions")
    first = landing.session_raw_load(spark, d, store).count()
    reports = store.read("user_session_channel_rejected_files").count()
    again = landing.session_raw_load(spark, d, store).count()
    assert first == again > 0
    rejected = [r.file_path for r in store.read("user_session_channel_rejected_files").collect()]
    loaded = {r.source_file for r in store.read("user_session_channel").select("source_file").distinct().collect()}
    assert len(rejected) == len(set(rejected)) == reports and not loaded & set(rejected)
    parsed = store.read("user_session_channel_parsed").select("file_path").distinct().collect()
    assert {r.file_path for r in parsed} == set(rejected)


def test_corrected_file_loads_later(spark):
    path = "landing/user_session_channel/1/a.csv"
    store = TableStore.fresh(spark, "corrected")
    for user in ("x", "7"):
        landing.load_session_files(store, _lines(spark, [(path, 1, "userId,sessionId,channel"), (path, 2, f"{user},s,c")]))
    assert [r.userId for r in store.read("user_session_channel").collect()] == [7]


def test_channel_default_when_omitted(spark):
    store = TableStore.fresh(spark, "defaults")
    store.ensure("user_session_channel", landing.USER_SESSION_CHANNEL_SCHEMA)
    from sparkyard.sinks.store import align_to
    rows = spark.createDataFrame([(1, "s")], "userId long, sessionId string")
    store.append("user_session_channel", align_to(rows, landing.USER_SESSION_CHANNEL_SCHEMA,
                                                  landing.COLUMN_DEFAULTS["user_session_channel"]))
    assert store.read("user_session_channel").first().channel == "direct"


def test_turning_movement_shape(spark):
    out = landing.turning_movement_load(spark, data_dir("sf0.01"))
    assert out.columns == ["objectid", "facilityid", "intid", "intname", "nodeno", "tm_lon", "tm_lat"]
    assert out.count() > 0


def test_read_landed_files_keeps_lines(spark, tmp_path):
    from sparkyard.sources.landed import read_landed_files
    folder = tmp_path / "landing" / "termination" / "2024-07-01"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_bytes(b"INDIVIDUAL_ID,ACCT_SUSPD_DATE\r\n1,2024-01-02\r\n\r\n\"2\",\r\n")
    (folder / "b.csv").write_bytes(b"INDIVIDUAL_ID,ACCT_SUSPD_DATE\n3,2024-01-03")
    lines = read_landed_files(spark, str(tmp_path / "landing"))
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines.collect())
    assert got == [("a.csv", 1, "INDIVIDUAL_ID,ACCT_SUSPD_DATE\r"), ("a.csv", 2, "1,2024-01-02\r"),
                   ("a.csv", 3, "\r"), ("a.csv", 4, '"2",\r'),
                   ("b.csv", 1, "INDIVIDUAL_ID,ACCT_SUSPD_DATE"), ("b.csv", 2, "3,2024-01-03")]
    good, rejects = good_and_rejects(parse_records(lines, landing.TERMINATION_FIELDS), landing.TERMINATION_FIELDS)
    assert sorted(tuple(r) for r in good.collect()) == [(1, dt.date(2024, 1, 2)), (2, None), (3, dt.date(2024, 1, 3))]
    assert [r.reason for r in rejects.collect()] == ["blank line"]


def test_leading_empty_field(spark):
    path = "landing/t/1/a.csv"
    lines = _lines(spark, [(path, 1, "a,b"), (path, 2, ',"x, y"'), (path, 3, ",z"), (path, 4, ",")])
    good, rejects = good_and_rejects(parse_records(lines, [Field("a"), Field("b")]), [Field("a"), Field("b")])
    assert sorted(map(repr, (tuple(r) for r in good.collect()))) == sorted(map(repr, [
        (None, "x, y"), (None, "z"), (None, None)]))
    assert rejects.count() == 0
