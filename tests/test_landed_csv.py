"""Reading a landing tree of CSV bar files, with the dirty cases collectors leave."""

import datetime as dt
import os

from pyspark.sql import functions as F

from panelrank.sources import klines as K

HEADER = "openTime,open,high,low,close,volume\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_dirty_tree(spark, tmp_path):
    root = str(tmp_path / "landing")
    d = f"{root}/5min"
    # Bars invented for the test: 2025-03-02 21:00 and 21:05 UTC belong to trade day 2025-03-03.
    write(f"{d}/AAA/AAA_5min_20250303.csv", HEADER + "1740949200000,10,12,9,11,1.5\n1740949500000,11,11,11,11,2\n")
    write(f"{d}/AAA/AAA_5min_20250304.csv", "\n")                        # newline only
    write(f"{d}/AAA/AAA_5min_20250305.csv", HEADER)                      # header only
    write(f"{d}/ETH_JPY/ETH_JPY_5min_20250303.csv", HEADER + "1740949200000,300,301,299,300,4\n")
    write(f"{d}/AAA/AAA_5min_2025-03-03 00:00:00.csv", HEADER + "1740949200000,10,12,9,11,1.5\n")
    write(f"{d}/AAA/BBB/BBB_5min_20250303.csv", HEADER + "1740949200000,5,5,5,5,1\n")
    rows = K.read_landed_csv(spark, root)
    panel = K.load_bar_panel(rows)
    got = sorted((r["symbol"], r["close"], str(r["trade_date"])) for r in panel.collect())
    assert got == [("AAA", 11.0, "2025-03-03"), ("AAA", 11.0, "2025-03-03"), ("ETH_JPY", 300.0, "2025-03-03")]
    listing = K.file_listing(spark, root)
    names = {os.path.basename(r["file_path"]) for r in listing.collect()}
    assert "AAA_5min_20250304.csv" in names and "AAA_5min_20250305.csv" in names
    status = {(r["symbol"], str(r["trade_date"])): r["status"]
              for r in K.skipped_inputs(listing, rows).collect()}
    assert status[("AAA", "2025-03-03")] == "ok"
    assert status[("AAA", "2025-03-04")] == "empty" and status[("AAA", "2025-03-05")] == "empty"
    assert status[("ETH_JPY", "2025-03-04")] == "missing"
    assert ("BBB", "2025-03-03") not in status
    assert rows.where(F.col("file_path").contains("BBB")).count() == 1


def test_only_the_files_asked_for_are_opened(spark, tmp_path):
    root = str(tmp_path / "landing")
    for symbol in ("AAA", "B{A,C}", "ETH_AAA"):  # made-up names, one of them with pattern signs
        for day in (28, 29, 30):
            write(f"{root}/5min/{symbol}/{symbol}_5min_202504{day}.csv", HEADER + "1740949200000,1,1,1,1,1\n")
    names = lambda **choice: sorted(os.path.basename(f).replace("%7B", "{").replace("%7D", "}")
                                    for f in K.read_landed_csv(spark, root, **choice).inputFiles())
    two_days = dict(first_date=dt.date(2025, 4, 29), last_date=dt.date(2025, 5, 1))
    assert len(names()) == 9 and len(names(**two_days)) == 6
    assert names(symbols=["AAA"], **two_days) == ["AAA_5min_20250429.csv", "AAA_5min_20250430.csv"]
    assert len(names(symbols=["B{A,C}"])) == 3
    assert K.read_landed_csv(spark, root, symbols=[]).isEmpty()
