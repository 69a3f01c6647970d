"""Historical strategy evaluation over a precomputed signal table.

The strategy is a state machine: cash is shared by all pairs and the daily
breaker feeds back into entries, so one parameter set must see the signals
in time order. Parallelism therefore comes from parameter sets. The signal
table is copied once per *group* of sets (not once per set), range-sorted
within partitions by (group, timestamp, pair), and streamed through
``mapInPandas`` batch by batch. NumPy finds the signals of a batch that a set
may act on, and only these are walked one at a time. Memory per task is one
batch plus the open positions of each set;
round-trip statistics are kept online (count, sums and Welford's mean and
variance), never as lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import ship_package

STARTING_CASH = 1000.0
TRADE_USD = 50.0
SLIPPAGE = 0.0005
FEE_RATE = 0.001
DRAWDOWN_LIMIT = 0.98
VIABILITY_UNIT = 0.3      # avg_max_outcome must reach 0.3% times the viability ratio
SHARPE_SCALE = math.sqrt(252)
DAY_US = 86_400_000_000

DEFAULTS = {"enter_similarity": 0.20, "exit_similarity": 0.10, "min_outcome_pct": 0.1,
            "min_viability_ratio": 1.5}

PARAM_SCHEMA = T.StructType([
    T.StructField("param_id", T.IntegerType()),
    T.StructField("enter_similarity", T.DoubleType()),
    T.StructField("exit_similarity", T.DoubleType()),
    T.StructField("min_outcome_pct", T.DoubleType()),
    T.StructField("min_viability_ratio", T.DoubleType()),
])

TRADE_SCHEMA = T.StructType([
    T.StructField("param_id", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("pair", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("cash", T.DoubleType()),
    T.StructField("equity", T.DoubleType()),
])

REPORT_FIELDS = ["ending_balance", "net_pnl", "return_pct", "total_trades", "buys", "sells", "blocked", "wins",
                 "losses", "win_rate", "avg_win", "avg_loss", "max_drawdown_pct", "total_fees", "avg_mae",
                 "sharpe_ratio"]
_LONG_FIELDS = {"total_trades", "buys", "sells", "blocked", "wins", "losses"}
REPORT_SCHEMA = T.StructType([T.StructField("param_id", T.IntegerType())] + [
    T.StructField(f, T.LongType() if f in _LONG_FIELDS else T.DoubleType()) for f in REPORT_FIELDS])


def parameter_grid() -> list[tuple]:
    """The sweep grid: enter 0.10-0.40 and exit 0.05-0.20 by 0.05, minimum
    outcome 0.0-0.5 by 0.1, viability 1.0-2.5 by 0.5, with exit < enter;
    numbered from 1 with enter outermost and viability innermost."""
    enters = [round(0.10 + 0.05 * i, 2) for i in range(7)]
    exits = [round(0.05 + 0.05 * i, 2) for i in range(4)]
    outcomes = [round(0.1 * i, 1) for i in range(6)]
    viabilities = [round(1.0 + 0.5 * i, 1) for i in range(4)]
    grid, pid = [], 0
    for e in enters:
        for x in exits:
            if not x < e:
                continue
            for m in outcomes:
                for v in viabilities:
                    pid += 1
                    grid.append((pid, e, x, m, v))
    return grid


def parameter_table(spark: SparkSession, grid: Sequence[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(list(grid or parameter_grid()), PARAM_SCHEMA)


class _Account:
    """State and report figures of one parameter set."""

    def __init__(self, param_id: int, enter: float, leave: float, min_outcome: float, viability: float):
        self.id, self.enter, self.exit = param_id, enter, leave
        self.ok_floor, self.viable_floor = max(min_outcome, 0.0), VIABILITY_UNIT * viability
        self.cash, self.posval, self.snapshot, self.breaker = STARTING_CASH, 0.0, STARTING_CASH, False
        self.day = None
        self.held: dict[str, tuple[float, float, float]] = {}  # quantity, entry price and fee of each open position
        self.buys = self.sells = self.blocked = self.round_trips = self.wins = 0
        self.fees = self.win_sum = self.loss_sum = self.ret_mean = self.ret_m2 = self.max_dd = 0.0
        self.peak = STARTING_CASH

    def act(self, day: int, pair: str, price: float, sim: float, ao: float, amo: float) -> tuple[str, float | None] | None:
        """What the set does at a signal, with the quantity; None for nothing.
        Equity changes only with a trade, so signals that the set does nothing at can be left out."""
        if day != self.day:
            self.day, self.snapshot, self.breaker = day, self.cash + self.posval, False
        if pair in self.held:
            if not sim < self.exit:
                return None
            quantity, entry, buy_fee = self.held.pop(pair)
            fill = price * (1 - SLIPPAGE)
            fee = fill * quantity * FEE_RATE
            self.cash += fill * quantity * (1 - FEE_RATE)
            self.posval -= quantity * entry
            self._round_trip((price - entry) * quantity - buy_fee - fee)
            done = "SELL"
        else:
            if not (sim >= self.enter and ao > self.ok_floor):
                return None
            if self.breaker or not (amo > 0 and amo >= self.viable_floor):
                self.blocked += 1
                return "BLOCKED", None
            if not self.cash >= TRADE_USD:
                return None
            quantity = TRADE_USD / price
            fill = price * (1 + SLIPPAGE)
            fee = fill * quantity * FEE_RATE
            self.cash -= fill * quantity * (1 + FEE_RATE)
            self.posval += quantity * price
            if quantity > 0:
                self.held[pair] = quantity, price, fee
            self.buys += 1
            done = "BUY"
        self.fees += fee
        equity = self.cash + self.posval
        self.peak = max(self.peak, equity)
        self.max_dd = max(self.max_dd, (self.peak - equity) / self.peak)
        self.breaker = self.breaker or equity < DRAWDOWN_LIMIT * self.snapshot
        return done, quantity

    def _round_trip(self, pnl: float) -> None:
        self.sells += 1
        self.round_trips += 1
        if pnl > 0:
            self.wins += 1
            self.win_sum += pnl
        else:
            self.loss_sum += pnl
        delta = pnl / TRADE_USD - self.ret_mean
        self.ret_mean += delta / self.round_trips
        self.ret_m2 += delta * (pnl / TRADE_USD - self.ret_mean)

    def close(self, pair: str) -> tuple[float, float]:
        """Close a position at its entry price; gives its quantity and that price."""
        quantity, entry, _ = self.held.pop(pair)
        self.cash += quantity * entry
        self.posval -= quantity * entry
        self._round_trip(0.0)
        return quantity, entry


class _Book:
    """The parameter sets of one group."""

    def __init__(self, params: Sequence[tuple]):
        self.accounts = [_Account(*x) for x in params]
        self.day = None
        self.order: dict[str, None] = {}  # pairs as they first appeared
        self.last_ts = None
        self.seq = 0
        # What a signal needs at least to matter to any set of the group.
        self.least_enter, self.most_exit = min(a.enter for a in self.accounts), max(a.exit for a in self.accounts)
        self.least_ok = min(a.ok_floor for a in self.accounts)
        self.open: set[str] = set()

    def idle(self, day: int, pair: str, sim: float, ao: float) -> bool:
        """Whether no set of the group can act on a signal. Equity changes only
        with an action, so after a day's first signal such a one changes nothing
        and can be passed over."""
        self.order.setdefault(pair)
        return day == self.day and not (sim >= self.least_enter and ao > self.least_ok or pair in self.open and sim < self.most_exit)

    def step(self, ts, day: int, pair: str, price: float, sim: float, ao: float, amo: float, emit: list | None):
        """Take all sets through one signal, so that their actions come in order of time."""
        self.day = day
        for account in self.accounts:
            done = account.act(day, pair, price, sim, ao, amo)
            if done and emit is not None:
                self._emit(emit, account, ts, pair, done[0], price, done[1])
        (self.open.add if any(pair in a.held for a in self.accounts) else self.open.discard)(pair)

    def advance(self, signals: pd.DataFrame) -> None:
        """Take each set by itself through a batch of signals in order of time.

        A set looks only at signals that it may enter or leave a position at. Of
        those to leave at, the first after one to enter at is enough: the pair is
        not held at the others."""
        pairs, names = pd.factorize(signals["pair"], use_na_sentinel=False)
        self.order.update(dict.fromkeys(names))
        by_pair = np.argsort(pairs, kind="stable")
        days, sim, ao, amo = (signals["ts_us"].to_numpy(np.int64) // DAY_US,
                              *(signals[c].to_numpy(np.float64) for c in ("similarity", "avg_outcome", "avg_max_outcome")))
        rows = list(zip(days.tolist(), signals["pair"], signals["price"].tolist(), sim.tolist(), ao.tolist(), amo.tolist()))
        names, pairs, sim, ao, amo = signals["pair"].tolist(), pairs[by_pair], sim[by_pair], ao[by_pair], amo[by_pair]
        for account in self.accounts:
            enter, leave = (sim >= account.enter) & (ao > account.ok_floor), sim < account.exit
            found = np.flatnonzero(enter | leave)
            only_leave, of = ~enter[found], pairs[found]
            # Signals of a kind that only count as blocked stand together as one.
            never = enter[found] & ~leave[found] & ~((amo[found] > 0) & (amo[found] >= account.viable_floor))
            same = of[1:] == of[:-1]
            first = np.ones(len(found), bool)
            first[1:] = ~(same & (only_leave[1:] & only_leave[:-1] | never[1:] & never[:-1]))
            starts = np.flatnonzero(first)
            times = np.diff(starts, append=len(found))
            where = by_pair[found[starts]]
            order = np.argsort(where)
            held = account.held
            for row, leaves, enters, blocks, n in zip(*(x[order].tolist() for x in (
                    where, leave[found[starts]], ~only_leave[starts], never[starts], times))):
                if names[row] in held:
                    if leaves:
                        account.act(*rows[row])
                elif blocks:
                    account.blocked += n
                elif enters and (account.cash >= TRADE_USD or account.breaker):
                    account.act(*rows[row])

    def _emit(self, emit: list, account: _Account, ts, pair: str, action: str, price: float, quantity: float | None) -> None:
        self.seq += 1
        emit.append((account.id, self.seq, ts, pair, action, price, quantity, account.cash, account.cash + account.posval))

    def close_all(self, emit: list | None) -> None:
        """Close every open position at its entry price, stamped with the
        last signal's time; a close counts as a sell and a losing round trip."""
        for pair in self.order:
            for account in self.accounts:
                if pair in account.held:
                    quantity, entry = account.close(pair)
                    if emit is not None:
                        self._emit(emit, account, self.last_ts, pair, "CLOSE", entry, quantity)

    def report(self) -> pd.DataFrame:
        def of(name: str) -> np.ndarray:
            return np.array([getattr(a, name) for a in self.accounts])

        trips, wins, cash = of("round_trips"), of("wins"), of("cash")
        rt, losses = np.maximum(trips, 1), trips - wins
        std = np.sqrt(of("ret_m2") / rt)
        sharpe = np.where((trips >= 2) & (std > 1e-10), of("ret_mean") / np.where(std > 0, std, 1.0) * SHARPE_SCALE, 0.0)
        net = cash - STARTING_CASH

        def r2(a):
            return np.round(a, 2)

        return pd.DataFrame({
            "param_id": of("id").astype(np.int32),
            "ending_balance": r2(cash), "net_pnl": r2(net), "return_pct": r2(net / 10.0),
            "total_trades": of("buys") + of("sells"), "buys": of("buys"), "sells": of("sells"),
            "blocked": of("blocked"), "wins": wins, "losses": losses,
            "win_rate": np.round(np.where(trips > 0, 100.0 * wins / rt, 0.0), 1),
            "avg_win": r2(np.where(wins > 0, of("win_sum") / np.maximum(wins, 1), 0.0)),
            "avg_loss": r2(np.where(losses > 0, of("loss_sum") / np.maximum(losses, 1), 0.0)),
            "max_drawdown_pct": r2(of("max_dd") * 100.0), "total_fees": r2(of("fees")), "avg_mae": 0.0,
            "sharpe_ratio": r2(sharpe)})


def _report_kernel(groups: dict[int, list[tuple]]):
    """The reports of each group's parameter sets."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books: dict[int, _Book] = {}
        for batch in batches:
            for grp, signals in batch.groupby("grp"):
                if grp not in books:
                    books[grp] = _Book(groups[int(grp)])
                books[grp].advance(signals)
        for book in books.values():
            book.close_all(None)
            yield book.report()
    return run


def _trade_kernel(groups: dict[int, list[tuple]]):
    """The actions of each group's parameter sets, in order of time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book, current, rows = None, None, []
        for batch in batches:
            cols = (batch["grp"].to_numpy(), batch["timestamp"], batch["ts_us"].to_numpy(np.int64) // DAY_US, batch["pair"].to_numpy(),
                    *(batch[c].to_numpy(np.float64) for c in ("price", "similarity", "avg_outcome", "avg_max_outcome")))
            for grp, ts, day, pair, price, sim, ao, amo in zip(*cols):
                if grp != current:
                    if book is not None:
                        book.close_all(rows)
                    current, book = grp, _Book(groups[int(grp)])
                book.last_ts = ts
                if not book.idle(day, pair, sim, ao):
                    book.step(ts, int(day), pair, float(price), float(sim), float(ao), float(amo), rows)
            if rows:
                yield pd.DataFrame(rows, columns=TRADE_SCHEMA.fieldNames())
                rows = []
        if book is not None:
            book.close_all(rows)
            yield pd.DataFrame(rows, columns=TRADE_SCHEMA.fieldNames())
    return run


def _run(signals: DataFrame, grid: Sequence[tuple], groups: int, emit_rows: bool) -> DataFrame:
    groups = max(1, min(groups, len(grid)))
    by_group: dict[int, list[tuple]] = {}
    for i, params in enumerate(grid):
        by_group.setdefault(i % groups, []).append(params)
    ship_package(signals.sparkSession)
    prepared = (signals.select("pair", "timestamp", "price", "similarity", "avg_outcome", "avg_max_outcome")
                .withColumn("ts_us", F.unix_micros("timestamp"))
                .withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
                .repartitionById(groups, F.col("grp"))
                .sortWithinPartitions("grp", "ts_us", "pair"))
    if emit_rows:
        return prepared.mapInPandas(_trade_kernel(by_group), TRADE_SCHEMA)
    return prepared.drop("timestamp").mapInPandas(_report_kernel(by_group), REPORT_SCHEMA)


def simulate(signals: DataFrame, params: dict | None = None) -> DataFrame:
    """Every BUY, SELL, BLOCKED and final CLOSE of one parameter set, with
    cash and equity after it; ``seq`` orders the actions."""
    p = {**DEFAULTS, **(params or {})}
    grid = [(1, p["enter_similarity"], p["exit_similarity"], p["min_outcome_pct"], p["min_viability_ratio"])]
    return _run(signals, grid, 1, emit_rows=True).drop("param_id")


def report(signals: DataFrame, params: dict | None = None) -> DataFrame:
    """The summary of one parameter set."""
    p = {**DEFAULTS, **(params or {})}
    grid = [(1, p["enter_similarity"], p["exit_similarity"], p["min_outcome_pct"], p["min_viability_ratio"])]
    return _run(signals, grid, 1, emit_rows=False).drop("param_id")


def sweep(signals: DataFrame, grid: Sequence[tuple] | None = None, groups: int | None = None) -> DataFrame:
    """The report of every parameter set of the grid, evaluated in parallel
    groups over one shared signal table.

    Each group reads the whole signal table once, so the number of groups
    trades parallelism against copies of the signals: by default one per
    core, and at most one per parameter set.
    """
    grid = list(grid or parameter_grid())
    groups = groups or signals.sparkSession.sparkContext.defaultParallelism
    reports = _run(signals, grid, groups, emit_rows=False)
    params = signals.sparkSession.createDataFrame(grid, PARAM_SCHEMA)
    return params.join(reports, "param_id")


def round_trips(trades: DataFrame) -> DataFrame:
    """Each BUY with the SELL or CLOSE that ends it; P&L at quoted prices
    minus both fees (slippage left out), 0 for a final close."""
    from pyspark.sql import Window
    legs = trades.where(F.col("action").isin("BUY", "SELL", "CLOSE"))
    w = Window.partitionBy("pair").orderBy("seq")
    nxt = F.lead(F.struct("timestamp", "action", "price"), 1).over(w)
    buys = legs.withColumn("_n", nxt).where(F.col("action") == "BUY")
    q = F.col("quantity")
    buy_fee = F.col("price") * F.lit(1 + SLIPPAGE) * q * F.lit(FEE_RATE)
    sell_fee = F.col("_n.price") * F.lit(1 - SLIPPAGE) * q * F.lit(FEE_RATE)
    closed = F.col("_n.action") == "CLOSE"
    pnl = F.when(closed, F.lit(0.0)).otherwise((F.col("_n.price") - F.col("price")) * q - buy_fee - sell_fee)
    return buys.select("pair", F.col("timestamp").alias("buy_time"), F.col("_n.timestamp").alias("sell_time"),
                       closed.alias("closed_at_end"), "quantity", pnl.alias("pnl"), (pnl > 0).alias("win"))


def pair_report(trips: DataFrame, signals: DataFrame) -> DataFrame:
    """Per-pair round-trip statistics; pairs with signals but no trades get zeros."""
    stats = (trips.groupBy("pair")
             .agg(F.count(F.lit(1)).alias("trades"), F.sum("pnl").alias("pnl"),
                  F.count_if(F.col("pnl") > 0).alias("wins"), F.count_if(F.col("pnl") <= 0).alias("losses"),
                  F.max("pnl").alias("best_trade"), F.min("pnl").alias("worst_trade")))
    pairs = signals.select("pair").distinct()
    return (pairs.join(stats, "pair", "left")
            .select("pair", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
                    F.round(F.coalesce("pnl", F.lit(0.0)), 2).alias("pnl"),
                    F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
                    F.coalesce("losses", F.lit(0)).cast("long").alias("losses"),
                    F.round(F.coalesce("best_trade", F.lit(0.0)), 2).alias("best_trade"),
                    F.round(F.coalesce("worst_trade", F.lit(0.0)), 2).alias("worst_trade")))


def leaderboard(sweep_result: DataFrame, top: int = 15, bottom: int = 5) -> DataFrame:
    """Best ``top`` and worst ``bottom`` sets by net P&L rounded to cents,
    ties by param id. The sweep has one row per set, a bounded table."""
    from pyspark.sql import Window
    ranked = sweep_result.withColumn("_key", F.round("net_pnl", 2))
    order = Window.orderBy(F.col("_key").desc(), F.col("param_id"))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    pos = ranked.withColumn("_pos", F.row_number().over(order)).withColumn("_n", n)
    cols = ["param_id", "enter_similarity", "exit_similarity", "min_outcome_pct", "min_viability_ratio", "net_pnl",
            "return_pct", "total_trades"]
    best = pos.where(F.col("_pos") <= top).select(F.lit("top").alias("board"), F.col("_pos").cast("int").alias("place"),
                                                  *cols)
    worst = (pos.where(F.col("_pos") > F.col("_n") - bottom)
             .select(F.lit("bottom").alias("board"),
                     (F.col("_pos") - (F.col("_n") - bottom)).cast("int").alias("place"), *cols))
    return best.unionByName(worst)
