"""The stored pattern index equals a full build after any order of changes."""

import datetime as dt
import random

import pytest

from candlewick.operators import pattern_index as PI
from candlewick.operators.patterns import build_patterns
from candlewick.plans.market_store import SCHEMAS
from candlewick.sources.day_tables import DayTables
from helpers import ts

START = ts("2026-03-01 00:00:00")


def price(minute, pair):
    return round(100 + 10 * random.Random(f"{pair}{minute // 7}").random() + minute % 7, 2)


def put(store, rows):
    """Make ``rows``, {(pair, minute): close}, the whole content of the candle table."""
    frame = store.spark.createDataFrame(
        [(pair, START + dt.timedelta(minutes=m), START + dt.timedelta(minutes=m + 1), c, c, c, c, 1, "live",
          str((START + dt.timedelta(minutes=m)).date()), "all") for (pair, m), c in rows.items()],
        SCHEMAS["candles"] + ", dt string, landed string")
    store.replace("candles", frame, ["pair", "window_start"])
    store.commit()


def patterns(rows):
    return sorted((r.pair, r.window_start, str(r)) for r in rows.collect())


def check(index, store):
    columns = [field.split()[0] for field in PI.INDEX_SCHEMAS["patterns"].split(", ")]
    found = patterns(index.read("patterns").select(*columns))
    assert found == patterns(build_patterns(store.read("candles")).select(*columns))
    return found


@pytest.fixture
def tables(spark, tmp_path):
    return (DayTables(spark, str(tmp_path / "index"), PI.INDEX_SCHEMAS), DayTables(spark, str(tmp_path / "store"), SCHEMAS))


def test_index_follows_every_kind_of_change(tables):
    index, store = tables
    # One pair has a candle a minute for two days, the other one every 40 minutes for ten.
    dense = {("A-USD", m): price(m, "A") for m in range(0, 2880) if m % 11}
    sparse = {("B-USD", m): price(m, "B") for m in range(0, 14_400, 40)}
    rows = {key: c for key, c in (dense | sparse).items() if key[1] < 1440}
    put(store, rows)
    assert PI.refresh_index(index, store)
    assert check(index, store)
    for change in [
        {key: c for key, c in (dense | sparse).items() if key[1] >= 1440},        # new days
        {("A-USD", 1430): 500.0, ("B-USD", 7200): 1.0},                           # corrected
        {("A-USD", 11): 99.0, ("B-USD", 9010): 130.0, ("C-USD", 5): 1.0},         # inserted, and a pair with one candle
    ]:
        rows |= change
        put(store, rows)
        assert PI.refresh_index(index, store)
        check(index, store)
    assert not PI.refresh_index(index, store)
    del rows["A-USD", 700]
    put(store, rows)
    PI.refresh_index(index, store)
    check(index, store)


def test_rewritten_days_without_a_change_rewrite_nothing(tables):
    index, store = tables
    rows = {("A-USD", m): price(m, "A") for m in range(0, 4000)}
    put(store, rows)
    PI.refresh_index(index, store)
    before = dict(index.parts["patterns"])
    put(store, rows)
    assert not PI.refresh_index(index, store)
    assert index.parts["patterns"] == before
    # The last day's candle reaches back into no more than one day before.
    put(store, rows | {("A-USD", 4000): 1.0})
    assert PI.refresh_index(index, store)
    assert index.parts["patterns"]["2026-03-01", "all"] == before["2026-03-01", "all"]


def test_a_stopped_run_is_repeated(tables, monkeypatch):
    index, store = tables
    put(store, {("A-USD", m): price(m, "A") for m in range(0, 300)})
    with monkeypatch.context() as patched:
        patched.setattr(DayTables, "commit", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            PI.refresh_index(index, store)
    again = DayTables(index.spark, index.path, PI.INDEX_SCHEMAS)
    assert again.read("patterns").count() == 0
    assert PI.refresh_index(again, store)
    assert check(again, store)
