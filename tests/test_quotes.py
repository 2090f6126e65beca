"""Quote-line scans, the yearly price jobs, validation and the report sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyfold.functions.quotes import WIDE_COLUMNS
from tallyfold.plans.feed_jobs import yearly_max_high_valid_from_lines
from tallyfold.sources.quotes import parse_lenient, validate

# Made-up quote lines spanning year ends; the blocks of row 2 fall in different years,
# row 4 has equal opens, and EURCHF sits near 9 so that a leak would show.
ROWS = [
    "2018.12.31,23:58,1.1450,1.1470,1.1440,1.1460,10,2018.12.31,23:59,0.8990,0.8995,0.8970,0.8980,4,2018.12.31,23:59,9.0,9.3,8.9,9.1,1",
    "2018.12.31,23:59,1.1455,1.1465,1.1430,1.1435,7,2019.01.01,00:00,0.9010,0.9050,0.9000,0.9030,6,2019.01.01,00:00,9.0,9.3,8.9,9.1,1",
    "2019.01.01,00:00,1.1400,1.1420,1.1390,1.1410,3,2019.01.01,00:01,0.9020,0.9040,0.9005,0.9015,2,2019.01.01,00:01,9.0,9.3,8.9,9.1,1",
    "2020.03.02,09:00,1.0000,1.0030,0.9990,1.0010,5,2020.03.02,09:17,1.0000,1.0040,0.9980,1.0020,8,2020.03.02,09:16,9.0,9.3,8.9,9.1,1",
]
EXPECTED = {  # symbol, year -> (high, open, close)
    ("EURGBP", "2018"): (0.8995, 0.899, 0.898), ("EURGBP", "2019"): (0.905, 0.902, 0.903),
    ("EURGBP", "2020"): (1.004, 1.0, 1.002), ("EURUSD", "2018"): (1.147, 1.1455, 1.146),
    ("EURUSD", "2019"): (1.142, 1.14, 1.141), ("EURUSD", "2020"): (1.003, 1.0, 1.001),
}


def lines_df(spark, lines):
    return spark.createDataFrame([(l,) for l in lines], "line string")


def f32(x):
    import numpy as np
    return float(np.float32(x))


def quote_rows(spark, lines):
    landed = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("a.csv", i, line, landed) for i, line in enumerate(lines)],
        "source_file string, line_no bigint, line string, file_time timestamp",
    )


def write_input(scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as fh:
        fh.write("\r\n".join(ROWS))
    return [path]


def test_lenient_parse_of_damaged_fields(spark):
    header = ",".join(WIDE_COLUMNS)
    damaged = ROWS[0].replace("1.1450", " 1.1450\t", 1).replace("1.1470", "N/A", 1).replace("1.1440", "1.14O0", 1)
    rows = parse_lenient(lines_df(spark, [header, "", damaged, ",".join(ROWS[0].split(",")[:7]), ROWS[0] + ",x",
                                          ROWS[0].replace("1.1460", "NaN", 1), ROWS[0].replace("1.1460", "-", 1)])).collect()
    assert rows[0].eurusd_date == "eurusd_date" and rows[0].eurusd_open is None
    assert all(v is None for v in rows[1])
    assert rows[2].eurusd_open == f32(1.145) and rows[2].eurusd_max is None and rows[2].eurusd_min is None
    assert rows[3].eurgbp_date is None and rows[3].eurusd_close == f32(1.146)
    assert rows[4].eurchf_volume == 1.0
    import math
    assert math.isnan(rows[5].eurusd_close) and rows[6].eurusd_close is None


def test_validation_reasons(spark):
    header = ",".join(WIDE_COLUMNS)
    cases = {
        ROWS[0]: None, ROWS[0] + "\r": None, ROWS[0] + ",": None, " \t": "blank", ROWS[0] + ",x": "fields",
        header: "date", ROWS[0].replace("2018.12.31", "2018.02.30", 1): "date",
        ROWS[0].replace("23:58", "24:00", 1): "time", ROWS[0].replace("1.1450", "NaN", 1): "number",
        ROWS[0].replace(",10,", ",1.0,", 1): "number", ROWS[0].replace("1.1450", " 1.1450", 1): "number",
        ROWS[0].replace("2018.12.31", "2018-12-31", 1): "date",
    }
    rows = validate(spark.createDataFrame([(k,) for k in cases], "line string")).collect()
    assert {r.line: r.reason for r in rows} == cases
    assert all(r.valid == (r.reason is None) for r in rows)


def test_yearly_max_high_over_valid_lines(spark):
    lines = spark.createDataFrame([(l,) for l in ROWS + ["junk", ""]], "line string")
    rows = yearly_max_high_valid_from_lines(lines).orderBy("key").collect()
    assert {r.key: r.max_price for r in rows} == {f"{s}_{y}": v[0] for (s, y), v in EXPECTED.items()}


def test_merging_file_versions_in_any_order_and_twice(spark, scratch):
    import datetime as dt
    from tallyfold.operators.bars import current_bars
    from tallyfold.plans.feed_jobs import merge_bars_table, merge_yearly_maxima
    t0 = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2019, 1, 2, tzinfo=dt.timezone.utc)
    schema = "source_file string, line_no bigint, line string, file_time timestamp"
    v0 = spark.createDataFrame([("a.csv", i, l, t0) for i, l in enumerate(ROWS)], schema)
    v1 = spark.createDataFrame([("a_rev1.csv", 0, ROWS[0].replace("1.1460", "1.1465", 1), t1)], schema)
    everything = current_bars(v0.unionByName(v1))
    merge_bars_table(spark, None, v0, os.path.join(scratch, "a1"))
    order_a = merge_bars_table(spark, os.path.join(scratch, "a1"), v1, os.path.join(scratch, "a2"))
    merge_bars_table(spark, None, v1, os.path.join(scratch, "b1"))
    order_b = merge_bars_table(spark, os.path.join(scratch, "b1"), v0, os.path.join(scratch, "b2"))
    again = merge_bars_table(spark, os.path.join(scratch, "b2"), v0, os.path.join(scratch, "b3"))
    for table in (order_a, order_b, again):
        assert sorted(table.drop("line_no").collect()) == sorted(everything.collect())
    m = spark.createDataFrame([("EURUSD_2019", 1.1), ("EURGBP_2019", 0.9)], "key string, max_price double")
    n = spark.createDataFrame([("EURUSD_2019", 1.2), ("EURUSD_2020", 1.0)], "key string, max_price double")
    once = sorted(map(tuple, merge_yearly_maxima(m, n).collect()))
    twice = sorted(map(tuple, merge_yearly_maxima(merge_yearly_maxima(m, n), n).collect()))
    assert once == twice == [("EURGBP_2019", 0.9), ("EURUSD_2019", 1.2), ("EURUSD_2020", 1.0)]


def quote_schema():
    from tallyfold.functions.quotes import wide_schema_ddl
    return wide_schema_ddl()
