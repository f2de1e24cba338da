"""Older CSV decision logs load into the decision table with real arrays."""

import datetime as dt

from panelrank.sources.decision_log import read_legacy_decision_log


def test_repeated_headers_and_python_lists(spark, tmp_path):
    # Rows invented for the test, in the older log layout.
    text = (
        "datetime,available_list,long_list,short_list\n"
        "2031-02-03 17:05:09.25,[],[],\"['AAA', 'QRS_JPY', 'ZZZ']\"\n"
        "datetime,available_list,long_list,short_list\n"
        "2031-02-03 17:10:11,\"['AAA']\",\"['MNO']\",[]\n"
    )
    path = tmp_path / "decisions.csv"
    path.write_text(text)
    rows = sorted(read_legacy_decision_log(spark, str(path)).collect(), key=lambda r: r["decided_at"])
    assert len(rows) == 2
    assert rows[0]["short_list"] == ["AAA", "QRS_JPY", "ZZZ"] and rows[0]["available_list"] == []
    assert rows[1]["available_list"] == ["AAA"] and rows[1]["long_list"] == ["MNO"] and rows[1]["short_list"] == []
    assert rows[0]["log_date"] == dt.date(2031, 2, 3)
    first = rows[0]["decided_at"]
    assert (first.hour, first.minute, first.second) == (17, 5, 9)
