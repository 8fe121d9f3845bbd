"""Forecast states against the plain filter's prediction."""

import numpy as np

from brute_filter import predict
from folders import tables
from sigmatrack.plans import tracking as jobs

STATE = ("px", "py", "vel", "yaw", "yaw_rate")


def test_forecast_horizons(spark):
    folder = tables("sf0.001")
    final = {r.track_id: r for r in jobs.final_track_states_job(spark, folder).collect()}
    got = jobs.forecast_horizons_job(spark, folder).collect()
    assert len(got) == 4 * len(final)
    for r in got:
        s = final[r.track_id]
        _, x, _ = predict(np.array(s.x), np.array(s.cov).reshape(5, 5), r.horizon_s)
        assert r.timestamp_us == s.timestamp_us + r.horizon_s * 1e6
        assert np.allclose([r[c] for c in STATE], x, rtol=1e-6, atol=1e-6)


def test_predict_to_time(spark):
    folder = tables("sf0.001")
    saved = {r.track_id: r for r in jobs.current_states(spark, folder).collect()}
    got = jobs.predict_to_time_job(spark, folder).collect()
    assert len(got) == len(saved)
    for r in got:
        s = saved[r.track_id]
        _, x, P = predict(np.array(s.x), np.array(s.cov).reshape(5, 5), (jobs.END_OF_DAY_US - s.timestamp_us) / 1e6)
        assert (r.seq, r.timestamp_us) == (s.seq, jobs.END_OF_DAY_US)
        scale = np.abs(P).max()
        assert np.allclose(r.x, x, rtol=1e-6, atol=1e-6 * max(1, np.abs(x).max())) and np.allclose(np.array(r.cov).reshape(5, 5), P, rtol=1e-6, atol=1e-6 * scale)
