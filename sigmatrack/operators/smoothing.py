"""Smoothed tracks: every estimate corrected by the readings that came after it.

The tracker leaves each track's estimates in one partition. They are sorted
there from last to first and scanned again, with the smoothed state carried from
one Arrow batch to the next, so neither a second shuffle nor a whole track in
memory is needed. What links an estimate to the next one does not depend on
later readings, so it is worked out for a whole batch at once; only the final
correction runs reading by reading.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, FilterConfig
from . import _ukf
from .scan import ESTIMATE_NAMES, _list_to_matrix, _same_as_prev
from .tracking import _arrow_fields, _as_list, track


def _links(x, P, dt, params):
    """Predicted mean after ``dt`` seconds, and the part of a correction there that applies to the state before."""
    _, ahead, P_ahead, d = _ukf.predict(x, P, dt, params)
    # Sigma points 1-5 and 8-12 lie at plus and minus the factor's columns; the noise points do not move the state.
    spread = _ukf.SPREAD * np.swapaxes(np.linalg.cholesky(P), 1, 2)
    cross = _ukf.WI * np.einsum("nki,nkj->nij", spread, d[:, 0:5] - d[:, 7:12])
    return ahead, cross @ np.linalg.inv(P_ahead)


class ReverseScanner:
    """Smooths one partition's estimates, which come sorted by track and from last to first."""

    def __init__(self, key, params, fields):
        self.key, self.params, self.fields = key, params, fields
        self.after = None  # (key, time, smoothed state) of the row before, which is the next reading

    def process(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        same = np.ones(n - 1, dtype=bool)
        for c in self.key:
            same &= _same_as_prev(batch.column(c))
        first_key = [batch.column(c)[0].as_py() for c in self.key]
        linked = np.r_[self.after is not None and self.after[0] == first_key, same]
        ts = batch.column("timestamp_us").to_numpy()
        x = np.stack([batch.column(c).to_numpy() for c in ESTIMATE_NAMES], axis=1)
        P = _list_to_matrix(batch.column("cov"), 25).reshape(n, 5, 5)
        dt = (np.r_[self.after[1] if linked[0] else 0, ts[:-1]] - ts) / 1e6
        ahead, gain = np.zeros((n, 5)), np.zeros((n, 5, 5))
        rows = np.flatnonzero(linked)
        if rows.size:
            args = (x[rows], P[rows], dt[rows], np.repeat(self.params, rows.size, axis=0))
            try:
                ahead[rows], gain[rows] = _links(*args)
            except np.linalg.LinAlgError as err:
                bad = rows[_ukf.first_failing(_links, rows.size, *args) or 0]
                track = {c: batch.column(c)[int(bad)].as_py() for c in self.key}
                raise _ukf.FilterError(f"track {track}: predicted covariance cannot be inverted at {int(ts[bad])}") from err
        # A track's rows lie together: correct the k-th row of all tracks at once.
        starts = np.flatnonzero(np.r_[True, ~same])
        lengths = np.diff(np.r_[starts, n])
        s = x.copy()
        if linked[0]:
            s[0] += gain[0] @ (self.after[2] - ahead[0])
        for k in range(1, int(lengths.max())):
            r = starts[lengths > k] + k
            s[r] += np.einsum("nij,nj->ni", gain[r], s[r - 1] - ahead[r])
        self.after = ([batch.column(c)[n - 1].as_py() for c in self.key], int(ts[-1]), s[-1].copy())
        made = {name: pa.array(s[:, i]) for i, name in enumerate(ESTIMATE_NAMES)}
        return pa.RecordBatch.from_arrays([made[f.name] if f.name in made else batch.column(f.name) for f in self.fields], schema=pa.schema(self.fields))


def smoothed_tracks(measurements: DataFrame, key=("track_id",), order_by=("seq",), config: FilterConfig | None = None) -> DataFrame:
    """Best state of every track at each of its readings, from all its readings.

    Takes what ``track`` takes and returns its rows without ``cov``. The last
    reading of a track keeps its estimate. Angles are never wrapped, as in the
    tracker. Repeated readings count once.
    """
    key, order_by = _as_list(key), _as_list(order_by)
    estimates = track(measurements, key, order_by, config=config)
    # Tracking leaves a track in one partition, so sorting there is enough.
    backwards = estimates.sortWithinPartitions(*key, *[F.col(c).desc() for c in order_by])
    schema = T.StructType([f for f in estimates.schema.fields if f.name != "cov"])
    params, fields = np.array([(config or DEFAULT_CONFIG).as_vector()]), _arrow_fields(schema)

    def scan(batches):
        scanner = ReverseScanner(key, params, fields)
        for batch in batches:
            if batch.num_rows:
                yield scanner.process(batch)

    return backwards.mapInArrow(scan, schema)
