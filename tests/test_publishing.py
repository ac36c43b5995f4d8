"""Tables published in versions, and the price file that is imported into one."""

import pytest

from satstack.sources.price_file import COLUMNS, import_price_file, read_price_file


def test_price_file(spark, tmp_path):
    header = ",".join(COLUMNS)
    good = ['" X,""é "" ",900,0.1,1e-7,3.0000000000000004,4.5,,6,7', "A,1800,1,2,3,4,5,6,7"]
    bad = ["A,soon,1,2,3,4,5,6,7", "A,900,1,2,3,,5,6,7", "A,900,1,2,3,n/a,5,6,7", "A"]
    (tmp_path / "prices").mkdir()
    (tmp_path / "prices" / "1.csv").write_text("\n".join([header, *good, good[1], *bad[:2]]), encoding="utf-8")
    (tmp_path / "prices" / "2.csv").write_text("\n".join([header, good[0], header, "", *bad[2:]]) + "\n", encoding="utf-8")
    candles = import_price_file(spark, f"{tmp_path}/prices", f"{tmp_path}/tables")
    assert sorted(map(tuple, candles.collect())) == [
        (' X,"é " ', 900, 0.1, 1e-7, 3.0000000000000004, 4.5, None, 6.0, 7),
        ("A", 1800, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7),
    ]
    refused = {r.line: r.reason for r in read_price_file(spark, f"{tmp_path}/prices")[1].collect()}
    assert refused == {bad[0]: "bad_timestamp", bad[1]: "bad_close", bad[2]: "bad_close", bad[3]: "bad_timestamp"}
