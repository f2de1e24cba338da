"""The replay of the trading rules against a plain loop over bars made up for the test."""

import datetime as dt
import random
from decimal import ROUND_FLOOR, ROUND_HALF_EVEN, Decimal

import pytest

from panelrank.operators.replay import replay
from panelrank.plans.replay import order_chances

START = dt.datetime(2025, 3, 3, 12)
RULES = {"A": ("0.5", "0.01"), "B": ("1", "3"), "C": ("0.001", "0.1")}  # D has none


def bars():
    draw = random.Random(4)
    out = []
    for symbol, price in (("A", 900), ("B", 40), ("C", 7), ("D", 5)):
        for k in range(600):
            if draw.random() < 0.9:
                price = max(1, price * (1 + draw.uniform(-0.03, 0.03)))
                close = round(price, 2) if k % 50 else 0.0
                out.append((symbol, START + dt.timedelta(minutes=5 * k), close, round(price * 0.98, 2), round(price * 1.02, 2), draw.randrange(1, 5)))
    return out


def plain_loop(rows):
    """N is 4: bought from rank 2 on, sold at rank 1."""
    at, fills = {(s, t): (low, high) for s, t, _, low, high, _ in rows}, []
    state = {}
    for symbol, time, close, _, _, rank in sorted(rows, key=lambda r: (r[0], r[1])):
        holding, cash = state.get(symbol, (Decimal(0), Decimal(0)))
        if symbol not in RULES or close <= 0:
            continue
        close, tick, lot = Decimal(str(close)), *map(Decimal, RULES[symbol])
        held = holding * close > 100
        if held == (rank > 1):
            continue
        price = ((close + (10 if held else -10) * tick) / tick).to_integral_value(ROUND_HALF_EVEN) * tick
        size = (1000 / (close * lot)).to_integral_value(ROUND_FLOOR) * lot
        size = min(size, holding) if held else size
        low, high = at.get((symbol, time + dt.timedelta(minutes=5)), (None, None))
        if price <= 0 or size <= 0 or low is None or not (Decimal(str(high)) >= price if held else Decimal(str(low)) <= price):
            continue
        holding, cash = (holding - size, cash + price * size) if held else (holding + size, cash - price * size)
        state[symbol] = holding, cash
        fills.append((symbol, time, "SELL" if held else "BUY", price, size, holding, cash))
    return fills


@pytest.mark.parametrize("slice_days", [1, 90])
def test_fills_equal_a_plain_loop(spark, slice_days):
    rows = bars()
    panel = spark.createDataFrame([(*r, r[1].date()) for r in rows],
                                  "symbol string, open_time timestamp, close double, low double, high double, predict_rank int, trade_date date")
    rules = spark.createDataFrame([(s, Decimal(t), Decimal(m)) for s, (t, m) in RULES.items()],
                                  "symbol string, tick_size decimal(18,8), min_order_size decimal(18,8)")
    got = sorted(map(tuple, replay(order_chances(panel, rules, 4), slice_days).collect()))
    assert got == plain_loop(rows) and {r[2] for r in got} == {"BUY", "SELL"}
    assert replay(order_chances(panel.limit(0), rules, 4)).count() == 0
