import datetime as dt
import random

import pytest

from changeloom.operators import rollups

DAY = dt.date(2026, 4, 6)


@pytest.mark.parametrize("parts", [1, 3])
def test_periods_from_merged_states_stay_within_their_bounds(spark, parts):
    pick = random.Random(parts)
    rows = [(DAY + dt.timedelta(pick.choice([0, 1, 2, 4, 9])), pick.randrange(9000), pick.choice([None, int(pick.expovariate(1e-3))]))
            for _ in range(60_000)]
    rows.append((DAY + dt.timedelta(30), 1, None))
    frames = [spark.createDataFrame(rows[k::parts], "day date, key long, lag_ms long") for k in range(parts)]
    states = rollups.daily_states(frames[0])
    for late in frames[1:]:
        states = rollups.update_states(states, late)
    found = rollups.period_rollup(states, (1, 3, 7)).collect()
    assert sorted((r.last_day, r.days) for r in found) == [(d, n) for d in sorted({r[0] for r in rows}) for n in (1, 3, 7)]
    for r in found:
        own = [x for x in rows if 0 <= (r.last_day - x[0]).days < r.days]
        lags = [x[2] for x in own if x[2] is not None]
        assert r.changes == len(own)
        assert r.keys_estimate == pytest.approx(len({x[1] for x in own}), rel=0.05)
        if not lags:
            assert r.p50_ms is None and r.p99_ms is None
            continue
        assert r.p50_ms in lags and r.p99_ms in lags
        assert min(sum(x <= r.p50_ms for x in lags), sum(x >= r.p50_ms for x in lags)) >= 0.49 * len(lags)
        assert sum(x <= r.p99_ms for x in lags) >= 0.98 * len(lags)
