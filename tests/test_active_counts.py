from datetime import date, timedelta
from random import Random

import pytest

from flatscope.operators import dominance


@pytest.mark.parametrize("rows_per_part", [7, 200_000])
def test_counts_match_brute_force_and_each_row_is_written_twice(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(dominance, "ROWS_PER_PART", rows_per_part)
    pick, first = Random(3), date(2018, 1, 1)
    rows = []
    for i in range(300):  # one group has most rows
        start = first + timedelta(pick.randrange(40))
        end = None if pick.random() < 0.3 else start + timedelta(pick.randrange(20))
        rows.append((i, pick.choice(["a", "a", "a", "b", None]), pick.choice([1, 1, 1, 2]), float(pick.randrange(25)), start, end))
    df = spark.createDataFrame(rows, "id int, place string, rooms int, price double, start date, end date")
    written, write = [], dominance.written_once
    monkeypatch.setattr(dominance, "written_once", lambda *a: written.append(write(*a)) or written[-1])
    got = {r.id: (r.active, r.active_lower) for r in
           dominance.with_active_counts(df, ["place", "rooms"], "price", "start", "end").collect()}
    for i, place, rooms, price, start, _ in rows:
        met = [y for y in rows if y[0] != i and y[1:3] == (place, rooms) and y[4] <= start and (y[5] is None or y[5] > start)]
        assert got[i] == (len(met), sum(y[3] < price for y in met))
    assert len(got) == len(rows)
    assert [table.count() for table in written[:2]] == [300, 300]
