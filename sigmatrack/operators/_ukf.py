"""Unscented Kalman filter step (CTRV motion model), vectorised over tracks.

Every array function works on a batch of independent tracks at once: states
are ``x`` of shape (n, 5) = (px, py, speed, yaw, yaw rate) and ``P`` of shape
(n, 5, 5). Parameters come per track as an (n, 13) array laid out as in
``FilterConfig.as_vector``, so tracks with different noise profiles can share
one call.

Conventions kept on purpose (they change the numbers against a textbook UKF):

* covariances (predicted state, measurement and cross) are spread about sigma
  point 0, not about the weighted mean, summing over points 1..14 only;
* measurement component 1 is wrapped as an angle for both sensors, so for
  lidar the ``py`` spread is folded into [-pi, pi);
* the innovation ``z - z_hat``, the mean bearing and the stored yaw are never
  wrapped;
* any time step is applied, zero or negative included.

``step_one`` is the same step for one track, for when a long track advances alone
and the cost of a NumPy call outweighs its work: it makes about half the calls. Both forms use
the same formulas in the same order (sums in sigma-point order, products
written out), take trigonometric values from the same NumPy kernels and the
Cholesky factor and inverse from the same LAPACK calls (which treat each
matrix of a stack on its own), so they give identical bits: a track's
estimates do not depend on which other tracks share its batch.
"""

from __future__ import annotations

import functools
import math

import numpy as np

N_X = 5
N_AUG = 7
N_SIGMA = 2 * N_AUG + 1
LAMBDA = 3 - N_AUG
SPREAD = math.sqrt(LAMBDA + N_AUG)
W0 = LAMBDA / (LAMBDA + N_AUG)
WI = 0.5 / (LAMBDA + N_AUG)
WEIGHTS = np.array([W0] + [WI] * (N_SIGMA - 1))
_TWO_PI = 2.0 * math.pi

# Column positions in the per-track parameter array.
P_STD_A, P_STD_YAWDD, P_THRESHOLD = 0, 1, 2
P_LIDAR = slice(3, 5)
P_RADAR = slice(5, 8)
P_INIT_DIAG = slice(8, 13)
N_PARAMS = 13
# Tracks that one NumPy call advances, so that they stay in the processor's cache, and up to which all products are made in one call.
TRACKS_AT_ONCE, FEW_TRACKS = 128, 24


class FilterError(ArithmeticError):
    """A covariance could not be factorised or a measurement covariance inverted."""


def wrap_angle(a):
    """Wrap angles into [-pi, pi); +pi maps to -pi."""
    return a - _TWO_PI * np.floor((a + math.pi) / _TWO_PI)


def _wrap(a: float) -> float:
    return a - _TWO_PI * math.floor((a + math.pi) / _TWO_PI)


def init_state(sensor_is_radar, z, params):
    """First-reading state: lidar (px, py, 0, 0, 0); radar from range, bearing, range rate."""
    n = z.shape[0]
    x = np.zeros((n, N_X))
    rho, phi, rho_dot = z[:, 0], z[:, 1], z[:, 2]
    x[:, 0] = np.where(sensor_is_radar, rho * np.cos(phi), z[:, 0])
    x[:, 1] = np.where(sensor_is_radar, rho * np.sin(phi), z[:, 1])
    x[:, 2] = np.where(sensor_is_radar, rho_dot, 0.0)
    x[:, 3] = np.where(sensor_is_radar, phi, 0.0)
    P = np.zeros((n, N_X, N_X))
    idx = np.arange(N_X)
    P[:, idx, idx] = params[:, P_INIT_DIAG]
    return x, P


# -- arrays of tracks -------------------------------------------------------------


def _cholesky(P):
    """Lower Cholesky factors of (n, 5, 5) matrices (LAPACK, each matrix on its own)."""
    return np.linalg.cholesky(P)


def _weighted_sum(points):
    """Sum over sigma points of ``w[k] * points[:, k]``, added in point order."""
    return np.cumsum(WEIGHTS[None, :, None] * points, axis=1)[:, -1]


def _weighted_outer_sum(a, b):
    """Sum over points 1..14 of ``(w * a_k) b_k^T``, added in point order.

    Both forms below add the points one after another, so they give the same
    bits. The cumulative sum is quicker for a few tracks; the running sum,
    which never holds all the terms at once, for many.
    """
    wa = WI * a
    if a.shape[0] < 48:
        return np.cumsum(wa[:, :, :, None] * b[:, :, None, :], axis=1)[:, -1]
    acc = wa[:, 0, :, None] * b[:, 0, None, :]
    for k in range(1, a.shape[1]):
        acc = acc + wa[:, k, :, None] * b[:, k, None, :]
    return acc


def predict(x, P, dt, params):
    """Propagate sigma points ``dt`` seconds.

    Returns the predicted sigma points (n, 15, 5), the predicted mean (n, 5),
    the predicted covariance (n, 5, 5) and the wrapped state offsets of points
    1..14 from point 0 (n, 14, 5).
    """
    n = x.shape[0]
    L = _cholesky(P)
    sig = np.zeros((n, N_SIGMA, N_AUG))
    sig[:, :, :N_X] = x[:, None, :]
    cols = np.swapaxes(SPREAD * L, 1, 2)
    sig[:, 1:6, :N_X] = x[:, None, :] + cols
    sig[:, 8:13, :N_X] = x[:, None, :] - cols
    noise_a = SPREAD * np.sqrt(params[:, P_STD_A] * params[:, P_STD_A])
    noise_y = SPREAD * np.sqrt(params[:, P_STD_YAWDD] * params[:, P_STD_YAWDD])
    sig[:, 6, 5], sig[:, 7, 6] = noise_a, noise_y
    sig[:, 13, 5], sig[:, 14, 6] = -noise_a, -noise_y

    px, py, v, yaw, yawd, nu_a, nu_yawdd = (sig[:, :, i] for i in range(N_AUG))
    t = np.asarray(dt, dtype=np.float64).reshape(n, 1)
    turning = np.abs(yawd) > params[:, P_THRESHOLD, None]
    safe_yawd = np.where(turning, yawd, 1.0)
    yaw_end = yaw + yawd * t
    cos_yaw = np.cos(yaw)
    sin_yaw = np.sin(yaw)
    px_p = np.where(turning, px + v / safe_yawd * (np.sin(yaw_end) - sin_yaw), px + v * t * cos_yaw)
    py_p = np.where(turning, py + v / safe_yawd * (cos_yaw - np.cos(yaw_end)), py + v * t * sin_yaw)

    pred = np.empty((n, N_SIGMA, N_X))
    pred[:, :, 0] = px_p + 0.5 * nu_a * t * t * cos_yaw
    pred[:, :, 1] = py_p + 0.5 * nu_a * t * t * sin_yaw
    pred[:, :, 2] = v + nu_a * t
    pred[:, :, 3] = yaw_end + 0.5 * nu_yawdd * t * t
    pred[:, :, 4] = yawd + nu_yawdd * t

    x_pred = _weighted_sum(pred)
    d = pred[:, 1:] - pred[:, :1]
    d[:, :, 3] = wrap_angle(d[:, :, 3])
    P_pred = _weighted_outer_sum(d, d)
    return pred, x_pred, P_pred, d


def _summed_products(A, B):
    """(p, q, n) times (q, r, n), matrix by matrix, summing over q in order."""
    return np.add.reduce(np.multiply(A[:, :, None], B, order="C"), axis=1)


def _step_alike(x, P, t, radar, z, params):
    """``step`` for two or more tracks whose readings come from the same sensor: state, covariance, squared innovation.

    Tracks lie along the last axis, so that NumPy works on whole rows of them and adds sigma points in order.
    Expected measurements follow the predicted state in one array, for fewer calls.
    """
    n, m = len(x), 3 if radar else 2
    cols = (SPREAD * _cholesky(P)).transpose(1, 2, 0)
    sig = np.empty((N_X, N_SIGMA, n))
    sig[:] = x.T[:, None]
    sig[:, 1:6] += cols
    sig[:, 8:13] -= cols
    px, py, v, yaw, yawd = sig
    std = params[:, : P_STD_YAWDD + 1].T
    nu = np.zeros((2, N_SIGMA, n))
    nu[0, 6], nu[1, 7] = SPREAD * np.sqrt(std * std)
    nu[0, 13], nu[1, 14] = -nu[0, 6], -nu[1, 7]
    half_a, half_y = 0.5 * nu * t * t
    nu *= t

    yaws = np.empty((2, N_SIGMA, n))
    yaws[0] = yaw
    yaw_end = np.add(yaw, yawd * t, out=yaws[1])
    (cos_yaw, cos_end), (sin_yaw, sin_end) = np.cos(yaws), np.sin(yaws)
    turning = np.abs(yawd) > params[:, P_THRESHOLD]
    arc = v / np.where(turning, yawd, 1.0)
    dx, dy = arc * (sin_end - sin_yaw), arc * (cos_yaw - cos_end)
    if not turning.all():
        way = v * t
        dx, dy = np.where(turning, dx, way * cos_yaw), np.where(turning, dy, way * sin_yaw)

    points = np.empty((N_X + m, N_SIGMA, n))
    px = np.add(px + dx, half_a * cos_yaw, out=points[0])
    py = np.add(py + dy, half_a * sin_yaw, out=points[1])
    v = np.add(v, nu[0], out=points[2])
    yaw = np.add(yaw_end, half_y, out=points[3])
    np.add(yawd, nu[1], out=points[4])
    if radar:  # range, bearing, range rate (0 at range 0)
        rho = np.sqrt(px * px + py * py, out=points[5])
        np.arctan2(py, px, out=points[6])
        points[7] = 0.0
        np.divide(px * (v * np.cos(yaw)) + py * (v * np.sin(yaw)), rho, out=points[7], where=rho != 0.0)
    else:
        points[N_X:] = points[:2]

    mean = np.add.reduce(WEIGHTS[:, None] * points, axis=1)
    off = points[:, 1:] - points[:, :1]
    off[3:7:3] = wrap_angle(off[3:7:3])  # yaw and measurement component 1
    weighted = WI * off
    if n <= FEW_TRACKS:
        spread = np.add.reduce(weighted[:, None] * off, axis=2)
    else:
        spread = np.empty((N_X + m, N_X + m, n))
        for row, terms in zip(spread, weighted):
            np.add.reduce(terms * off, axis=1, out=row)
    noise = params[:, P_RADAR if radar else P_LIDAR].T
    for i, std in enumerate(noise, N_X):
        spread[i, i] += std * std
    P_pred, S, T = spread[:N_X, :N_X], spread[N_X:, N_X:], spread[:N_X, N_X:]
    S_inv = np.linalg.inv(S.transpose(2, 0, 1))
    K = _summed_products(T, S_inv.transpose(1, 2, 0))
    resid = z[:, :m].T - mean[N_X:]
    x_new = mean[:N_X] + np.add.reduce(K * resid, axis=1)
    P_new = P_pred - _summed_products(_summed_products(K, S), K.transpose(1, 0, 2))
    return x_new.T, P_new.transpose(2, 0, 1), np.einsum("ni,nij,nj->n", resid.T, S_inv, resid.T)


def step(x, P, dt, is_radar, z, params, nis=None):
    """Predict every track by ``dt`` and correct it with its reading.

    ``is_radar`` (n,) picks the measurement model per track; ``z`` is (n, 3)
    with lidar readings in the first two columns. ``nis`` (n,), if given, is
    filled with how far each reading was from the expected one: the innovation
    squared, in units of its covariance.
    """
    x_out, P_out = np.empty(x.shape), np.empty(P.shape)
    nis = np.empty(len(x)) if nis is None else nis
    for radar in (False, True):
        own = np.flatnonzero(is_radar == radar)
        for i in range(0, own.size, TRACKS_AT_ONCE):
            g = own[i : i + TRACKS_AT_ONCE]
            g = np.repeat(g, 2) if g.size == 1 else g  # NumPy adds a lone track's points in another order
            x_out[g], P_out[g], nis[g] = _step_alike(x[g], P[g], dt[g], radar, z[g], params[g])
    return x_out, P_out


def first_failing(fn, n, *arrays):
    """Index of the first track on which ``fn`` raises, retrying track by track."""
    for i in range(n):
        try:
            fn(*(a[i : i + 1] for a in arrays))
        except np.linalg.LinAlgError:
            return i
    return None


# -- one track ---------------------------------------------------------------------------


@functools.lru_cache(maxsize=64)
def _noise_points(std_a, std_yawdd):
    """Rows nu_a, nu_yawdd and their halves at the 15 sigma points."""
    nu = np.zeros((2, N_SIGMA))
    nu[0, 6], nu[1, 7] = SPREAD * math.sqrt(std_a * std_a), SPREAD * math.sqrt(std_yawdd * std_yawdd)
    nu[0, 13], nu[1, 14] = -nu[0, 6], -nu[1, 7]
    return np.vstack([nu, 0.5 * nu])


def _sum_in_order(terms):
    """Sum over the first axis, one after another: the terms lie in C order, so NumPy adds whole rows."""
    return np.add.reduce(terms, axis=0)


def step_one(x, P, dt, is_radar, z, prm, nis=None):
    """``step`` for one track: ``x`` 5 floats, ``P`` 25 floats row-major, ``prm`` a parameter row.

    Returns (x, P) as lists, bit-identical to ``step`` on the same track. The
    squared innovation is appended to the list ``nis``, if given. State and
    measurement share one array of sigma points, so that each NumPy call does the most.
    """
    t, m = dt, 3 if is_radar else 2
    cols = (SPREAD * np.linalg.cholesky(np.array(P).reshape(5, 5))).T
    sig = np.empty((N_SIGMA, N_X))
    sig[:] = x
    sig[1:6] += cols
    sig[8:13] -= cols
    px, py, v, yaw, yawd = sig.T
    nu = _noise_points(prm[P_STD_A], prm[P_STD_YAWDD]) * t
    half_a, half_y = nu[2:] * t

    yaws = np.empty((2, N_SIGMA))
    yaws[0] = yaw
    yaw_end = np.add(yaw, yawd * t, out=yaws[1])
    (cos_yaw, cos_end), (sin_yaw, sin_end) = np.cos(yaws), np.sin(yaws)
    turning = np.abs(yawd) > prm[P_THRESHOLD]
    n_turning = np.count_nonzero(turning)
    if n_turning:
        arc = v / (yawd if n_turning == N_SIGMA else np.where(turning, yawd, 1.0))
        dx, dy = arc * (sin_end - sin_yaw), arc * (cos_yaw - cos_end)
    if n_turning < N_SIGMA:
        way = v * t
        ahead_x, ahead_y = way * cos_yaw, way * sin_yaw
        dx, dy = (np.where(turning, dx, ahead_x), np.where(turning, dy, ahead_y)) if n_turning else (ahead_x, ahead_y)

    points = np.empty((N_SIGMA, N_X + m))  # predicted state, then expected measurement
    rows = points.T
    px = np.add(px + dx, half_a * cos_yaw, out=rows[0])
    py = np.add(py + dy, half_a * sin_yaw, out=rows[1])
    v = np.add(v, nu[0], out=rows[2])
    yaw = np.add(yaw_end, half_y, out=rows[3])
    np.add(yawd, nu[1], out=rows[4])
    if is_radar:
        rho = np.sqrt(px * px + py * py, out=rows[5])
        rows[6] = np.arctan2(py, px)
        closing = px * (v * np.cos(yaw)) + py * (v * np.sin(yaw))
        if np.count_nonzero(rho) == N_SIGMA:
            np.divide(closing, rho, out=rows[7])
        else:
            rows[7] = np.where(rho != 0.0, closing / np.where(rho != 0.0, rho, 1.0), 0.0)
    else:
        points[:, N_X:] = points[:, :2]

    mean = _sum_in_order(WEIGHTS[:, None] * points)
    off = points[1:] - points[0]
    angles = off[:, 3:7:3]  # yaw and measurement component 1
    angles -= _TWO_PI * np.floor((angles + math.pi) / _TWO_PI)
    spread = _sum_in_order((WI * off)[:, :, None] * off[:, None, :])
    noise = prm[P_RADAR] if is_radar else prm[P_LIDAR]
    for i, std in enumerate(noise, N_X):
        spread[i, i] += std * std
    P_pred, S, T = spread[:N_X, :N_X], spread[N_X:, N_X:], spread[:N_X, N_X:].T
    S_inv = np.linalg.inv(S)
    K = _sum_in_order(np.multiply(S_inv[:, :, None], T[:, None, :], order="C"))  # transposed, as is KS
    resid = z[:m] - mean[N_X:]
    if nis is not None:
        r, Si = resid.tolist(), S_inv.tolist()
        nis.append(sum(r[i] * Si[i][j] * r[j] for i in range(m) for j in range(m)))
    x_new = mean[:N_X] + _sum_in_order(K * resid[:, None])
    KS = _sum_in_order(np.multiply(S[:, :, None], K[:, None, :], order="C"))
    P_new = P_pred - _sum_in_order(KS[:, :, None] * K[:, None, :])
    return x_new.tolist(), P_new.ravel().tolist()
