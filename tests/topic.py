"""The input topic decoded and stamped in plain Python, each message with its own arrival as now."""

import datetime as dt

EPOCH = dt.datetime(1970, 1, 1)


def closed_totals(orders):
    """Totals of closed windows, the hour each closed in, late rows, and open windows' totals."""
    totals, late, closed_in, clock, open_ = {}, [], {}, None, set()
    for row in orders:
        arrival, country, amount, ms = row[:4]
        start = ms - ms % 60_000
        if clock is not None and start + 65_000 <= clock:
            late.append(row)
        else:
            totals[country, start] = totals.get((country, start), 0.0) + amount
            open_.add((country, start))
        if clock is None or ms > clock:
            clock = ms
            for key in [k for k in open_ if k[1] + 65_000 <= clock]:
                closed_in[key] = arrival[0].replace(minute=0, second=0, microsecond=0)
                open_.remove(key)
    return totals, closed_in, late
