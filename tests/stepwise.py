"""Day-by-day reference stock ledger in exact fractions, used to validate the closed-form implementation."""

from collections import Counter, defaultdict
from fractions import Fraction
from typing import NamedTuple


class StockDay(NamedTuple):
    observed: float
    opening: float
    unfulfilled: float
    closing: float


def build_reference_ledger(
    units: dict[tuple, float], purchase_lines: list[tuple]
) -> dict[tuple, StockDay]:
    """Build the stock ledger from units sold, keyed by (date, store, family), and purchase_lines rows."""
    received = Counter()
    for _, _, _, receipt_date, store, family, _, ordered_qty, received_qty, *_ in set(
        purchase_lines
    ):
        if ordered_qty > 0 and received_qty is not None:
            received[receipt_date, store, family] += Fraction(str(received_qty))

    series = defaultdict(list)
    for key in sorted(units):
        series[key[1:]].append((key, Fraction(str(units[key]))))

    ledger = {}
    for days in series.values():
        first_date = days[0][0][0]
        initial_demand = [
            demand for key, demand in days if (key[0] - first_date).days < 90
        ]
        stock = max(round(14 * sum(initial_demand) / len(initial_demand)), 0)
        for key, demand in days:
            fulfilled = min(demand, stock + received[key])
            closing = stock + received[key] - fulfilled
            ledger[key] = StockDay(
                *map(float, (demand, stock, demand - fulfilled, closing))
            )
            stock = closing
    return ledger
