"""Landed sales lines that are sent again, across restarts and beyond the 90
days in which they may land. All lines are made up for the test."""

from __future__ import annotations

from collections import Counter

from tests.conftest import rows
from tillroll.streaming.deliveries import start_first_deliveries

DAY = 86_400
MARCH = 16_861 * DAY  # 2016-03-01


def test_first_deliveries_across_restarts_and_expiry(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    first, second, old = f"{MARCH}#1#5", f"{MARCH + 9}#2#7", f"{MARCH - 91 * DAY}#3#1"
    files = [
        [("in/2016-03-01/a.txt", line) for line in (first, first, second, old, "broken#")],
        # Sent again under another name, once with a third sale.
        [("in/2016-03-02/b.txt", line) for line in (first, first, first)] + [("in/2016-03-01/c.txt", second), ("undated/d.txt", second)],
        # The newest landing date moves on; the first slot's time is over.
        [("in/2017-01-01/e.txt", f"{MARCH + 300 * DAY}#4#2")],
        [("in/2017-01-02/f.txt", f"{MARCH + 300 * DAY}#4#2"), ("in/2017-01-02/f.txt", first)],
    ]
    states = []
    for number, lines in enumerate(files):
        # Each file is one run of the stream, stopped and started again.
        spark.createDataFrame(lines, "source_file string, value string").coalesce(1).write.parquet(str(tmp_path / f"piece{number}"))
        part = next((tmp_path / f"piece{number}").glob("*.parquet"))
        part.rename(landing / f"{number}.parquet")
        stream = spark.readStream.schema("source_file string, value string").parquet(str(landing))
        sales, late = start_first_deliveries(stream, root, disorder_days=1)
        sales.awaitTermination()
        late.awaitTermination()
        states.append(sales.lastProgress["stateOperators"][0]["numRowsTotal"] if sales.lastProgress else None)
    passed = Counter((value, copy) for value, copy, *_ in rows(spark.read.parquet(f"{root}/sales")))
    assert passed == Counter([(first, 1), (first, 2), (first, 3), (second, 1), (f"{MARCH + 300 * DAY}#4#2", 1)])
    aside = Counter((file, value) for file, value, *_ in rows(spark.read.parquet(f"{root}/late")))
    assert aside == Counter([("in/2016-03-01/a.txt", old), ("undated/d.txt", second), ("in/2017-01-02/f.txt", first)])
    # Only the slot of the newest sale is still remembered.
    assert states[-1] == 1
