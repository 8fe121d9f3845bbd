"""Ordered per-track scan over Arrow batches.

The tracker needs each track's readings in order, one after another, because
the filter is a non-linear fold. Spark delivers a partition that is hash
partitioned by the track key and sorted by (key, kind, order) as a stream of
Arrow record batches; ``TrackScanner`` walks that stream. Inside a batch the
k-th reading of every track is advanced in one vectorised NumPy call, so the
cost per batch is set by its longest run of one track, not by its row count.
The state of the last, still open track is carried into the next batch, so no
track is ever held in memory whole.

Each track can run under several noise profiles side by side: the batch's rows
are then taken once for each profile, and all copies advance in the same calls.

Input columns the scanner reads (the rest pass through untouched):

* the key columns and the order columns;
* ``_st_kind``: 0 for a saved-state row that seeds a track, 1 for a reading;
* ``sensor_type`` ('L' or 'R'), ``timestamp_us``, ``raw_measurements``;
* ``_st_param``: row index into the parameter table, of the first profile if there are several;
* ``_st_x`` and ``_st_cov`` on saved-state rows, when states are given.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from . import _ukf

KIND = "_st_kind"
PARAM = "_st_param"
STATE_X = "_st_x"
STATE_COV = "_st_cov"
INTERNAL = (KIND, PARAM, STATE_X, STATE_COV)
# Columns that the scan can add beside the estimate.
NIS, PROFILE = "nis", "profile"
ESTIMATE_NAMES = ("px", "py", "vel", "yaw", "yaw_rate")
N_MEASURED = {"L": 2, "R": 3}
# What a filter step raises on values that it cannot go on from.
STEP_ERRORS = (np.linalg.LinAlgError, OverflowError, ValueError)
# When this few tracks remain active in a batch, each is finished on its own
# (``_ukf.step_one``, bit-identical to the vectorised step).
SCALAR_TRACKS = 6
# Seconds. A longer step forward breaks a track in time just as a step back does, e.g. after a time that was cut short.
LONGEST_STEP = 3600.0


def breaks_time(dt):
    """Whether a step of ``dt`` seconds (a number or an array) leads back or too far ahead for a prediction."""
    return (dt < 0) | (dt > LONGEST_STEP)


def all_finite(x, P) -> bool:
    """Whether a single track's state, given as lists, has only finite values."""
    return all(map(math.isfinite, x)) and all(map(math.isfinite, P))


def _same_as_prev(arr) -> np.ndarray:
    """Null-safe equality of each element with the one before it (length n-1)."""
    if len(arr) < 2:
        return np.zeros(0, dtype=bool)
    a = arr.slice(1)
    b = arr.slice(0, len(arr) - 1)
    eq = pc.equal(a, b)
    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
    res = pc.if_else(pc.is_null(eq), both_null, eq)
    return np.asarray(res.to_numpy(zero_copy_only=False), dtype=bool)


def _list_to_matrix(arr, width: int) -> np.ndarray:
    """A list<double> Arrow array of at most ``width`` values each as an (n, width) matrix, NaN padded."""
    n = len(arr)
    out = np.full((n, width), np.nan)
    if n == 0:
        return out
    offsets = arr.offsets.to_numpy()
    lengths = np.diff(offsets)
    values = arr.values.to_numpy(zero_copy_only=False)
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    lengths = np.where(valid, np.minimum(lengths, width), 0)
    rows = np.repeat(np.arange(n), lengths)
    within = np.arange(rows.size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    src = np.repeat(offsets[:-1], lengths) + within
    out[rows, within] = values[src].astype(np.float64)
    return out


class TrackScanner:
    """Runs the filter over a sorted stream of Arrow batches of one partition."""

    def __init__(self, key_cols, order_cols, params, resume_col=None, dedupe=True, out_fields=None,
                 copies=1, last_only=False, made=("cov",), give_up_above=None, truth=None, restart=False):
        self.key_cols = list(key_cols)
        self.order_cols = list(order_cols)
        self.params = np.asarray(params, dtype=np.float64).reshape(-1, _ukf.N_PARAMS)
        self.resume_col = resume_col
        self.dedupe = dedupe
        self.out_fields = out_fields
        self.profiles = len(self.params)
        self.params = np.vstack([self.params, *[self.params[-1:]] * (copies - 1)])  # fills up the last block
        self.params_list = self.params.tolist()
        self.copies = copies  # profiles that each reading runs under
        self.last_only = last_only  # give only each track's last row of a batch
        self.made = made  # columns to add beside the estimate: cov, NIS, PROFILE
        # A track that fails after a value above this gives nulls from there on; None: every failure is an error.
        self.give_up_above = give_up_above
        self.restart = restart  # a track that a break in time has spoilt starts anew
        self.truth = truth  # columns with the true position: give errors summed by track, not rows
        self.carry = None

    # -- state carried between batches ------------------------------------
    def _carry_matches(self, batch) -> bool:
        if self.carry is None:
            return False
        return all(batch.column(c)[0].as_py() == v for c, v in zip(self.key_cols, self.carry["key"]))

    def _first_is_copy(self, batch) -> bool:
        c = self.carry
        if c is None or c["last_kind"] != 1 or int(batch.column(KIND)[0].as_py()) != 1:
            return False
        return all(batch.column(o)[0].as_py() == v for o, v in zip(self.order_cols, c["last_order"]))

    def _fail(self, batch, row, err, what="covariance cannot be factorised or inverted"):
        row = int(row) % batch.num_rows
        key = {c: batch.column(c)[row].as_py() for c in self.key_cols if c not in INTERNAL}
        order = {c: batch.column(c)[row].as_py() for c in self.order_cols}
        raise _ukf.FilterError(f"track {key}: {what} at reading {order}") from err

    def _check(self, batch, wrong, what):
        """Fail at the first row that is ``wrong``, naming its track."""
        if wrong.any():
            self._fail(batch, np.argmax(wrong), None, what)

    @staticmethod
    def _sizes(arr) -> np.ndarray:
        """Length of each list, -1 for null."""
        return pc.fill_null(pc.list_value_length(arr), -1).to_numpy(zero_copy_only=False)

    # -- one batch -----------------------------------------------------------
    def process(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        if n == 0:
            none = np.zeros(0, dtype=int)
            if self.truth:
                return self._summed(batch, none, none > 0, none > 0, np.zeros((0, 5)), none)
            return self._output(batch, none > 0, np.zeros((0, 5)), np.zeros((0, 25)), np.zeros(0), none)
        changed = np.ones(n, dtype=bool)
        all_same = np.ones(n - 1, dtype=bool)
        for c in self.key_cols:
            all_same &= _same_as_prev(batch.column(c))
        changed[1:] = ~all_same
        continues = self._carry_matches(batch)
        changed[0] = not continues

        kind = np.asarray(batch.column(KIND).to_numpy(zero_copy_only=False), dtype=np.int64)
        dup = np.zeros(n, dtype=bool)
        if self.dedupe:
            same_order = np.ones(n - 1, dtype=bool)
            for c in self.order_cols:
                same_order &= _same_as_prev(batch.column(c))
            dup[1:] = same_order & ~changed[1:] & (kind[1:] == 1) & (kind[:-1] == 1)
            if continues and self._first_is_copy(batch):
                dup[0] = True

        ts_int = np.asarray(batch.column("timestamp_us").to_numpy(zero_copy_only=False), dtype=np.int64)
        sensor = batch.column("sensor_type").to_numpy(zero_copy_only=False)
        is_radar = np.asarray(sensor == "R", dtype=bool)
        reading = kind == 1
        self._check(batch, reading & ~is_radar & (sensor != "L"), "unknown sensor type")
        expected = np.where(is_radar, N_MEASURED["R"], N_MEASURED["L"])
        self._check(batch, reading & (self._sizes(batch.column("raw_measurements")) != expected), "wrong number of measured values")
        z = _list_to_matrix(batch.column("raw_measurements"), 3)
        param_idx = np.asarray(batch.column(PARAM).to_numpy(zero_copy_only=False), dtype=np.int64)
        self._check(batch, reading & (param_idx < 0), "unknown noise profile")
        has_states = STATE_X in batch.schema.names
        if has_states:
            for name, size in ((STATE_X, 5), (STATE_COV, 25)):
                self._check(batch, ~reading & (self._sizes(batch.column(name)) != size), "wrong size of the saved state")
            st_x = _list_to_matrix(batch.column(STATE_X), 5)
            st_cov = _list_to_matrix(batch.column(STATE_COV), 25).reshape(n, 5, 5)
        resume = None
        if self.resume_col is not None:
            resume = batch.column(self.resume_col).to_numpy(zero_copy_only=False)

        starts = np.flatnonzero(changed)
        if continues:
            starts = np.r_[0, starts]
        per_copy = starts.size
        lengths = np.diff(np.r_[starts, n])
        m = self.copies
        if m > 1:  # all rows once for each profile, profile by profile
            kind, dup, ts_int, is_radar, z = (np.concatenate([a] * m) for a in (kind, dup, ts_int, is_radar, z))
            param_idx = (np.arange(m)[:, None] + param_idx).reshape(-1)
            starts = (np.arange(m)[:, None] * n + starts).reshape(-1)
            lengths = np.tile(lengths, m)
        n_groups = starts.size
        first, last = slice(None, None, per_copy), slice(per_copy - 1, None, per_copy)  # of each copy's groups

        gx = np.zeros((n_groups, 5))
        gP = np.zeros((n_groups, 5, 5))
        gts_int = np.zeros(n_groups, dtype=np.int64)
        ginit = np.zeros(n_groups, dtype=bool)
        gfloor_set = np.zeros(n_groups, dtype=bool)
        gfloor = np.zeros(n_groups, dtype=np.int64)
        gwild = np.zeros(n_groups, dtype=bool)  # has had a value above give_up_above
        glost = np.zeros(n_groups, dtype=bool)  # gives nulls from now on
        gbroken = np.zeros(n_groups, dtype=bool)  # has had a break in time, or may have had one before its saved state
        if continues:
            c = self.carry
            gx[first], gP[first], gts_int[first], ginit[first] = c["x"], c["P"], c["ts_int"], c["init"]
            gfloor_set[first], gfloor[first] = c["floor_set"], c["floor"]
            gwild[first], glost[first], gbroken[first] = c["wild"], c["lost"], c["broken"]

        out_x = np.full((n * m, 5), np.nan)
        out_P = np.full((n * m, 25), np.nan)
        out_nis = np.full(n * m, np.nan)
        emit = np.zeros(n * m, dtype=bool)
        lost = np.zeros(n * m, dtype=bool)

        ctx = (kind, dup, resume, ts_int, is_radar, z, param_idx, st_x if has_states else None,
               st_cov if has_states else None, gx, gP, gts_int, ginit, gfloor_set, gfloor, gwild, glost, gbroken, out_x, out_P, out_nis, emit, lost)
        for k in range(int(lengths.max())):
            act = np.flatnonzero(lengths > k)
            if act.size <= SCALAR_TRACKS:
                for g in act:
                    self._finish_scalar(batch, ctx, int(g), int(starts[g] + k), int(starts[g] + lengths[g]))
                break
            rows = starts[act] + k
            kinds = kind[rows]
            state_rows = kinds == 0
            if state_rows.any():
                g, r = act[state_rows], rows[state_rows]
                gx[g], gP[g], gts_int[g] = st_x[r], st_cov[r], ts_int[r]
                ginit[g] = gbroken[g] = True
                if resume is not None:
                    gfloor_set[g] = True
                    gfloor[g] = resume[r]
            take = ~state_rows & ~dup[rows]
            if resume is not None:
                take &= ~(gfloor_set[act] & (resume[rows] <= gfloor[act]))
            if not take.any():
                continue
            g, r = act[take], rows[take]
            emit[r] = True
            if glost.any():
                lost[r] = glost[g]
                g, r = g[~glost[g]], r[~glost[g]]
            fresh = ~ginit[g]
            if fresh.any():
                gf, rf = g[fresh], r[fresh]
                x0, P0 = _ukf.init_state(is_radar[rf], z[rf], self.params[param_idx[rf]])
                gx[gf], gP[gf], gts_int[gf], ginit[gf] = x0, P0, ts_int[rf], True
                out_x[rf], out_P[rf] = x0, P0.reshape(-1, 25)
            cont = ~fresh
            if cont.any():
                gc, rc = g[cont], r[cont]
                dt = (ts_int[rc] - gts_int[gc]) / 1e6
                args = (gx[gc], gP[gc], dt, is_radar[rc], z[rc], self.params[param_idx[rc]])
                nis = np.empty(len(rc))
                try:
                    x1, P1 = _ukf.step(*args, nis=nis)
                except np.linalg.LinAlgError as err:
                    if self.give_up_above is None and not self.restart:
                        bad = _ukf.first_failing(_ukf.step, len(rc), *args)
                        self._fail(batch, rc[bad if bad is not None else 0], err)
                    x1, P1 = self._apart(args, nis)
                if self.restart:
                    gbroken[gc] |= breaks_time(dt)
                    bad = self._spoilt(x1, P1, dt < 0)
                    if bad.any():
                        self._check(batch, np.isin(np.arange(n * m), rc[bad & ~gbroken[gc]]), "filter step fails or estimate is not finite")
                        x1[bad], P1[bad] = _ukf.init_state(is_radar[rc[bad]], z[rc[bad]], self.params[param_idx[rc[bad]]])
                        nis[bad] = np.nan
                if self.give_up_above is not None:
                    bad = ~(np.isfinite(x1).all(axis=1) & np.isfinite(P1).all(axis=(1, 2)))
                    if bad.any():
                        self._give_up(batch, rc[bad], gwild[gc[bad]])
                        glost[gc[bad]] = lost[rc[bad]] = True
                        x1[bad], P1[bad], nis[bad] = np.nan, np.nan, np.nan
                gx[gc], gP[gc], gts_int[gc] = x1, P1, ts_int[rc]
                out_x[rc], out_P[rc], out_nis[rc] = x1, P1.reshape(-1, 25), nis
            if self.give_up_above:
                gwild[g] |= self._wild(gx[g], gP[g])

        finite = np.isfinite(out_x).all(axis=1) & np.isfinite(out_P).all(axis=1)
        self._check(batch, emit & ~finite & ~lost, "estimate is not finite")
        out_nis[lost] = np.inf
        self.carry = {
            "key": [batch.column(c)[n - 1].as_py() for c in self.key_cols],
            "last_order": [batch.column(c)[n - 1].as_py() for c in self.order_cols],
            "last_kind": int(kind[n - 1]),
            "x": gx[last].copy(),
            "P": gP[last].copy(),
            "ts_int": gts_int[last].copy(),
            "init": ginit[last].copy(),
            "floor_set": gfloor_set[last].copy(),
            "floor": gfloor[last].copy(),
            "wild": gwild[last].copy(),
            "lost": glost[last].copy(),
            "broken": gbroken[last].copy(),
        }
        if self.truth:
            return self._summed(batch, starts, emit, lost, out_x, param_idx)
        if self.last_only:
            rows = np.flatnonzero(emit)
            group = np.searchsorted(starts, rows, side="right")
            emit[rows[:-1][group[1:] == group[:-1]]] = False
        emit &= param_idx < self.profiles
        return self._output(batch, emit, out_x, out_P, out_nis, param_idx)

    def _wild(self, x, P):
        """Which tracks have a value above the bound beyond which rounding decides their estimates."""
        size = np.maximum(np.abs(x).max(axis=-1), np.abs(P).reshape(*x.shape[:-1], 25).max(axis=-1))
        return size > self.give_up_above

    @staticmethod
    def _spoilt(x, P, back):
        """Which states cannot be gone on from: not finite, or without a Cholesky factor after a step back."""
        bad = ~(np.isfinite(x).all(axis=1) & np.isfinite(P).all(axis=(1, 2)))
        for i in np.flatnonzero(back & ~bad):
            bad[i] = TrackScanner._without_factor(P[i])
        return bad

    @staticmethod
    def _without_factor(P) -> bool:
        try:
            np.linalg.cholesky(np.reshape(P, (5, 5)))
        except np.linalg.LinAlgError:
            return True
        return False

    def _give_up(self, batch, rows, wild, err=None):
        """Fail unless all tracks of ``rows`` may go on without estimates."""
        if self.give_up_above > 0 and not np.all(wild):
            self._fail(batch, np.atleast_1d(rows)[np.argmin(wild)], err, "filter step fails or estimate is not finite")

    @staticmethod
    def _apart(args, nis):
        """One filter step for each track on its own; NaN where it fails."""
        x, P = np.full_like(args[0], np.nan), np.full_like(args[1], np.nan)
        for i in range(len(x)):
            try:
                x[i : i + 1], P[i : i + 1] = _ukf.step(*(a[i : i + 1] for a in args), nis=nis[i : i + 1])
            except np.linalg.LinAlgError:
                nis[i] = np.nan
        return x, P

    def _finish_scalar(self, batch, ctx, g, r0, r1):
        """Run rows r0..r1-1 of group ``g`` one by one with the step for one track."""
        (kind, dup, resume, ts_int, is_radar, z, param_idx, st_x, st_cov,
         gx, gP, gts_int, ginit, gfloor_set, gfloor, gwild, glost, gbroken, out_x, out_P, out_nis, emit, lost) = ctx
        params = self.params_list
        x, P = gx[g].tolist(), gP[g].reshape(-1).tolist()
        prev, init = int(gts_int[g]), bool(ginit[g])
        floor_set, floor = bool(gfloor_set[g]), int(gfloor[g])
        wild, gone, broken = bool(gwild[g]), bool(glost[g]), bool(gbroken[g])
        rows, xs, Ps, nis = [], [], [], []
        surprise = nis if NIS in self.made else None
        for r in range(r0, r1):
            if kind[r] == 0:
                x, P, prev, init = st_x[r].tolist(), st_cov[r].reshape(-1).tolist(), int(ts_int[r]), True
                broken = True
                if resume is not None:
                    floor_set, floor = True, int(resume[r])
                continue
            if dup[r] or (floor_set and int(resume[r]) <= floor):
                continue
            if gone:
                emit[r] = lost[r] = True
                continue
            if not init:
                x0, P0 = _ukf.init_state(is_radar[r : r + 1], z[r : r + 1], self.params[param_idx[r : r + 1]])
                x, P, init = x0[0].tolist(), P0[0].reshape(-1).tolist(), True
                nis.append(np.nan)
            else:
                dt = (int(ts_int[r]) - prev) / 1e6
                try:
                    x, P = _ukf.step_one(x, P, dt, bool(is_radar[r]), z[r].tolist(), params[param_idx[r]], surprise)
                    failure = None if all_finite(x, P) else ValueError("estimate is not finite")
                except STEP_ERRORS as err:
                    failure = err
                broken = broken or breaks_time(dt)
                if failure and self.give_up_above is None and not (self.restart and broken):
                    self._fail(batch, r, failure, "filter step fails or estimate is not finite")
                if self.restart and broken and (failure or (dt < 0 and self._without_factor(P))):
                    x0, P0 = _ukf.init_state(is_radar[r : r + 1], z[r : r + 1], self.params[param_idx[r : r + 1]])
                    x, P = x0[0].tolist(), P0[0].reshape(-1).tolist()
                    nis[len(rows) :] = [np.nan]
                if self.give_up_above is not None and failure:
                    self._give_up(batch, r, wild, failure)
                    del nis[len(rows) :]
                    emit[r] = lost[r] = gone = True
                    continue
            if self.give_up_above:
                wild = wild or bool(self._wild(np.array(x), np.array(P)))
            prev = int(ts_int[r])
            rows.append(r)
            xs.append(x)
            Ps.append(P)
        if rows:
            out_x[rows] = np.array(xs)
            out_P[rows] = np.array(Ps)
            if surprise is not None:
                out_nis[rows] = nis
            emit[rows] = True
        gx[g], gP[g], gts_int[g], ginit[g] = x, np.array(P).reshape(5, 5), prev, init
        gfloor_set[g], gfloor[g] = floor_set, floor
        gwild[g], glost[g], gbroken[g] = wild, gone, broken

    def _summed(self, batch, starts, emit, lost, out_x, param_idx) -> pa.RecordBatch:
        """One row for each track and profile of the batch: readings with a true position, summed squared distance, failure."""
        true = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in self.truth]
        far = sum((np.tile(t, self.copies) - out_x[:, i]) ** 2 for i, t in enumerate(true))
        scored = emit & ~lost & np.isfinite(np.tile(true[0] + true[1], self.copies))
        sums = [np.add.reduceat(v, starts) if len(starts) else v for v in (scored.astype(np.int64), np.where(scored, far, 0.0), lost.astype(np.int64))]
        keep = np.flatnonzero(param_idx[starts] < self.profiles)
        own = batch.take(pa.array(starts[keep] % max(batch.num_rows, 1)))
        made = {"n": sums[0][keep], "squares": sums[1][keep], "failed": sums[2][keep] > 0, PROFILE: param_idx[starts[keep]]}
        cols = [pa.array(made[f.name]) if f.name in made else own.column(f.name) for f in self.out_fields]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(cols, self.out_fields)], schema=pa.schema(self.out_fields))

    def _output(self, batch, emit, out_x, out_P, out_nis, param_idx) -> pa.RecordBatch:
        rows = np.flatnonzero(emit)
        kept = batch.take(pa.array(rows % max(batch.num_rows, 1)))
        # Lost tracks have null estimates.
        made = {name: pa.array(out_x[rows, i], from_pandas=True) for i, name in enumerate(ESTIMATE_NAMES)}
        schema = pa.schema(self.out_fields)
        if "cov" in self.made:
            offsets = pa.array(np.arange(0, 25 * (rows.size + 1), 25, dtype=np.int32))
            gone = pa.array(np.isnan(out_P[rows, 0])) if self.give_up_above is not None else None
            made["cov"] = pa.ListArray.from_arrays(offsets, pa.array(out_P[rows].reshape(-1)), mask=gone)
        if NIS in self.made:
            made[NIS] = pa.array(out_nis[rows], from_pandas=True)  # null after a track's first reading
        if PROFILE in self.made:
            made[PROFILE] = pa.array(param_idx[rows])
        cols = [made[f.name] if f.name in made else kept.column(f.name) for f in schema]
        return pa.RecordBatch.from_arrays(
            [c.cast(f.type) if c.type != f.type else c for c, f in zip(cols, schema)], schema=schema
        )
