"""Bursts do not depend on the order in which messages arrive, nor on replayed micro-batches."""

import datetime as dt
import os
import random
from barworks.streaming import sessions


def test_any_order_gives_the_same_bursts(spark, scratch):
    draw, start = random.Random(9), dt.datetime(2024, 1, 1)
    times = [(draw.choice("AB"), start + dt.timedelta(minutes=draw.randint(0, 3000))) for _ in range(150)]
    times += [("C", start), ("C", start + dt.timedelta(minutes=30)), ("C", start + dt.timedelta(minutes=60, microseconds=1)), ("C", start)]
    expected = []
    for symbol in "ABC":
        bursts = []
        for at in sorted(t for s, t in times if s == symbol):
            if bursts and at - bursts[-1][1] <= dt.timedelta(minutes=30):
                bursts[-1][1:] = [at, bursts[-1][2] + 1]
            else:
                bursts.append([at, at, 1])
        ends = [None] + [b[1] for b in bursts]
        expected += [(symbol, *b, e and (b[0] - e).total_seconds()) for b, e in zip(bursts, ends)]
    for order in range(2):
        draw.shuffle(times)
        table = os.path.join(scratch, str(order))
        for n in range(3):
            batch = spark.createDataFrame(times[n::3], "symbol string, at timestamp_ntz")
            sessions.merge_bursts(batch, n, table)
            sessions.merge_bursts(batch, n, table)  # replayed after a stop
        assert sorted(tuple(r) for r in sessions.read_sessions(spark, table).collect()) == sorted(expected, key=lambda r: r[:2])
