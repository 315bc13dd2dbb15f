import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.sources import csv_files
from cardsentry.sources.tables import RAW_COLUMNS, RAW_SCHEMA
from cardsentry.plans.ingest import sample_rows

# File column order as delivered: unnamed index first, trans_num after dob.
DELIVERED = ["", "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first", "last",
             "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob",
             "trans_num", "unix_time", "merch_lat", "merch_long", "is_fraud"]


def made_up_lines():
    """Invented delivered files with the awkward cases (not real data)."""
    good = ["0,2019-01-02 21:44:52,4000123400001111,\"Corlo, Wex and \"\"Pim\"\"\",grocery_pos,173.04,"
            "Ann, Lee,F,1 Main St,Springfield,NC,54959,29.1031,-119.2357,477,\"Clerk, senior\","
            "1995-01-17,aaa1,1325627092,28.45,-119.38,0\r",
            "1,2019-01-03 10:00:00,4000123400001111,Shop,travel,N/A,  Bo ,Lee,M,2 Elm,Town,CA,7,"
            "1.5,2.5,10,Chef,1980-02-29,aaa2,12.3.4,1e,-,2",
            "2,not a time,123,Shop,travel,5.5,Cy,Lee,M,2 Elm,Town,CA,,1.5,2.5,10,Chef,1980-13-01,aaa3",
            "",
            "2,not a time,123,Shop,travel,5.5,Cy,Lee,M,2 Elm,Town,CA,,1.5,2.5,10,Chef,1980-13-01,aaa3"]
    files = {
        "f1.csv": ["﻿" + ",".join(DELIVERED) + "\r"] + good,
        "f2.csv": [",".join(DELIVERED + ["channel"]), "9,2020-01-01 00:00:00,5,M,c,1.25,A,B,F,S,C,ST,1,"
                   "1.0,2.0,3,J,2000-01-01,bbb1,7,1.0,2.0,1,pos"],
        "f3.csv": [",".join([c for c in DELIVERED if c != "merch_long"]), "0,2020-01-01 00:00:00"],
    }
    return [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]


def brute_force(lines):
    """Plain-Python reading of the same files."""
    by_file = {}
    for f, n, line in sorted(lines):
        by_file.setdefault(f, []).append(line.lstrip("﻿").rstrip("\r"))
    out = []
    conv = {"timestamp_ntz": lambda v: dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S"),
            "date": lambda v: dt.datetime.strptime(v, "%Y-%m-%d").date(),
            "bigint": int, "int": int, "double": float, "string": str}
    for f, rows in by_file.items():
        header = next(csv.reader([rows[0]]))
        if set(RAW_COLUMNS) - set(header):
            continue
        for line in rows[1:]:
            if line == "":
                continue
            fields = next(csv.reader([line]))
            rec = []
            for field in RAW_SCHEMA.fields:
                i = header.index(field.name)
                v = fields[i] if i < len(fields) and fields[i] != "" else None
                try:
                    v = None if v is None else conv[field.dataType.simpleString()](v)
                except ValueError:
                    v = None
                rec.append(v)
            out.append(tuple(rec))
    return sorted(out, key=repr)


def test_parse_matches_brute_force(spark):
    lines = spark.createDataFrame(made_up_lines(), "file_name string, line_no int, line string")
    got = sorted((tuple(r) for r in csv_files.parse_transactions(lines).collect()), key=repr)
    assert got == brute_force(made_up_lines())
    assert len(got) == 5


def test_required_columns_report(spark):
    lines = spark.createDataFrame(made_up_lines(), "file_name string, line_no int, line string")
    rep = {r.file_name: r for r in csv_files.required_columns_report(lines).collect()}
    assert rep["f1.csv"].passed and rep["f1.csv"].missing == [] and rep["f1.csv"].extra == []
    assert rep["f2.csv"].passed and rep["f2.csv"].extra == ["channel"]
    assert not rep["f3.csv"].passed and rep["f3.csv"].missing == ["merch_long"]


def test_missing_names_sorted_and_case_sensitive(spark):
    header = ",".join(["trans_num", "AMT", "merchant", "zeta"])
    lines = spark.createDataFrame([("x.csv", 1, header)], "file_name string, line_no int, line string")
    r = csv_files.required_columns_report(lines).first()
    assert r.missing == sorted(set(RAW_COLUMNS) - {"trans_num", "merchant"})
    assert r.extra == ["AMT", "zeta"]


def test_sample_is_repeatable_and_exact_size(spark, sf001):
    df = spark.read.parquet(f"{sf001}/card_txns.parquet")
    a = sample_rows(df, 100, 42).collect()
    b = sample_rows(df.repartition(5), 100, 42).collect()
    assert len(a) == 100 and sorted(map(repr, a)) == sorted(map(repr, b))
    assert len(sample_rows(df.limit(30), 100, 42).collect()) == 30


def test_files_in_storage_read_like_stored_lines(spark, tmp_path):
    by_file = {}
    for f, n, line in made_up_lines():
        by_file.setdefault(f, []).append(line)
    for f, lines in by_file.items():
        (tmp_path / f).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    read = csv_files.read_delivered_files(spark, str(tmp_path))
    got = sorted(tuple(r) for r in read.collect())
    # The reader drops a byte-order mark itself.
    assert got == sorted((f"file:{tmp_path}/{f}", n, line.removeprefix("\ufeff")) for f, n, line in made_up_lines())
    rows = sorted((tuple(r) for r in csv_files.parse_transactions(read).collect()), key=repr)
    assert rows == brute_force(made_up_lines())


def test_guard_names_every_missing_column(spark):
    from cardsentry.sources.tables import require_columns

    frame = spark.range(1).select(*[F.lit("x").alias(c) for c in [*RAW_COLUMNS, "terminal"]])
    assert require_columns(frame) is frame
    with pytest.raises(ValueError, match="zip$") as error:
        require_columns(frame.drop("zip", "dob").withColumnRenamed("job", "Job_"))
    assert str(error.value).endswith("dob, job, zip")


def test_wide_file_over_several_splits(spark, tmp_path):
    # Made-up deliveries: 100 columns, and more bytes than one split takes.
    names = [f"extra_{i}" for i in range(78)] + RAW_COLUMNS
    values = ["1"] * 78 + ["2020-01-02 03:04:05" if c == "trans_date_trans_time" else "7" for c in RAW_COLUMNS]
    (tmp_path / "wide.csv").write_text("\n".join([",".join(names)] + [",".join(values)] * 500) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = csv_files.read_delivered_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 1
        assert sorted(r.line_no for r in lines.collect()) == list(range(1, 502))
        rows = csv_files.parse_transactions(lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 500 and {r.trans_num for r in rows} == {"7"}


def test_conform_keeps_typed_times(spark):
    from cardsentry.sources.tables import conform_raw

    time = dt.datetime(2020, 1, 2, 3, 4, 5, 678000)
    frame = spark.range(1).select(*[
        F.lit(time).cast("timestamp_ntz").cast("timestamp").alias(c) if c in ("trans_date_trans_time", "dob") else F.lit("1").alias(c) for c in RAW_COLUMNS])
    row = conform_raw(frame).first()
    assert (row.trans_date_trans_time, row.dob) == (time, time.date())


def test_conform_and_full_refresh(spark):
    from cardsentry.plans.ingest import load_full_refresh

    # Made-up string-typed rows in another column order with an extra column.
    cols = list(reversed(RAW_COLUMNS)) + ["channel"]
    values = {c: "1" for c in RAW_COLUMNS}
    values.update(trans_date_trans_time="2020-01-02 03:04:05", dob="1990-12-31", amt="12.5",
                  zip="N/A", trans_num="t1")
    df = spark.createDataFrame([tuple(values.get(c, "pos") for c in cols)], ", ".join(f"`{c}` string" for c in cols))
    version, n = load_full_refresh(spark, df)
    assert n == 1
    r = spark.read.parquet(version).first()
    assert spark.read.parquet(version).columns == RAW_COLUMNS
    assert (r.trans_num, r.amt, r.zip, r.dob) == ("t1", 12.5, None, dt.date(1990, 12, 31))
    assert r.trans_date_trans_time == dt.datetime(2020, 1, 2, 3, 4, 5)


def test_files_of_one_name_in_two_folders_load_once_each(spark, tmp_path):
    from cardsentry.sources.tables import RAW_COLUMNS

    header = ",".join(["", *RAW_COLUMNS])
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.csv").write_text(f"{header}\n0,{folder}" + "," * 21 + "\n")
    table = csv_files.parse_transactions(csv_files.read_delivered_files(spark, f"{tmp_path}/*/*.csv"))
    assert sorted(row.trans_num for row in table.collect()) == ["a", "b"]


def test_single_file_without_a_required_column_leaves_the_table(spark, tmp_path):
    import pytest

    from cardsentry.plans import ingest
    from cardsentry.session import output_path
    from cardsentry.sources import sinks
    from cardsentry.sources.tables import RAW_COLUMNS

    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text(",".join(["", *RAW_COLUMNS]) + "\n0,only" + "," * 21 + "\n")
    bad.write_text(",".join(["", *RAW_COLUMNS[:-1]]) + "\n0,lost" + "," * 20 + "\n")
    assert [row.trans_num for row in ingest.load_csv_file(spark, str(good)).collect()] == ["only"]
    version = sinks.latest_version(spark, output_path(spark, ingest.RAW_TABLE))
    with pytest.raises(ValueError, match="is_fraud"):
        ingest.load_csv_file(spark, str(bad))
    assert sinks.latest_version(spark, output_path(spark, ingest.RAW_TABLE)) == version


def test_lines_of_a_file_are_parsed_once_and_not_exchanged(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(["", *RAW_COLUMNS]) + "\n0,only" + "," * 21 + "\n")
    lines = csv_files.read_delivered_files(spark, str(tmp_path))
    table = csv_files.parse_transactions(lines, csv_files.header_lines(lines))
    assert [row.trans_num for row in table.collect()] == ["only"]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan
    assert plan.count("from_csv") <= 3  # the header for its check, the header for its places, the line
