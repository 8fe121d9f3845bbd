"""A plain, one-track-at-a-time unscented Kalman filter, written straight from the
filter's definition, used as the brute-force check of the vectorised tracker.

It loops over sigma points one by one and shares no code with the library.
"""

import math

import numpy as np

STD_A, STD_YAWDD = 0.45, 0.55
LIDAR_R = np.diag([0.15**2, 0.15**2])
RADAR_R = np.diag([0.3**2, 0.03**2, 0.3**2])
THRESHOLD = 0.001
N_AUG = 7
LAM = 3 - N_AUG
W = [LAM / (LAM + N_AUG)] + [0.5 / (LAM + N_AUG)] * (2 * N_AUG)


def norm_angle(a):
    two_pi = 2 * math.pi
    return a - two_pi * math.floor((a + math.pi) / two_pi)


def first_state(sensor, z, init_diag=(1, 1, 1, 1, 1)):
    if sensor == "L":
        x = np.array([z[0], z[1], 0.0, 0.0, 0.0])
    else:
        rho, phi, rd = z
        x = np.array([rho * math.cos(phi), rho * math.sin(phi), rd, phi, 0.0])
    return x, np.diag(np.asarray(init_diag, dtype=float))


def move(p, dt, threshold):
    px, py, v, yaw, yawd, na, nyy = p
    if abs(yawd) > threshold:
        px2 = px + v / yawd * (math.sin(yaw + yawd * dt) - math.sin(yaw))
        py2 = py + v / yawd * (math.cos(yaw) - math.cos(yaw + yawd * dt))
    else:
        px2 = px + v * dt * math.cos(yaw)
        py2 = py + v * dt * math.sin(yaw)
    return np.array(
        [
            px2 + 0.5 * na * dt * dt * math.cos(yaw),
            py2 + 0.5 * na * dt * dt * math.sin(yaw),
            v + na * dt,
            yaw + yawd * dt + 0.5 * nyy * dt * dt,
            yawd + nyy * dt,
        ]
    )


def predict(x, P, dt, std_a=STD_A, std_yawdd=STD_YAWDD, threshold=THRESHOLD):
    Pa = np.zeros((7, 7))
    Pa[:5, :5] = P
    Pa[5, 5] = std_a**2
    Pa[6, 6] = std_yawdd**2
    L = np.linalg.cholesky(Pa)
    xa = np.concatenate([x, [0.0, 0.0]])
    pts = [xa] + [xa + math.sqrt(3) * L[:, j] for j in range(7)] + [xa - math.sqrt(3) * L[:, j] for j in range(7)]
    X = [move(p, dt, threshold) for p in pts]
    xm = np.zeros(5)
    for i in range(15):
        xm = xm + W[i] * X[i]
    Pm = np.zeros((5, 5))
    for i in range(1, 15):
        d = X[i] - X[0]
        d[3] = norm_angle(d[3])
        Pm = Pm + np.outer(W[i] * d, d)
    return X, xm, Pm


def measure(p, sensor):
    if sensor == "L":
        return np.array([p[0], p[1]])
    r = math.sqrt(p[0] ** 2 + p[1] ** 2)
    rd = (p[0] * p[2] * math.cos(p[3]) + p[1] * p[2] * math.sin(p[3])) / r if r != 0 else 0.0
    return np.array([r, math.atan2(p[1], p[0]), rd])


def update(X, xm, Pm, sensor, z, R):
    Z = [measure(p, sensor) for p in X]
    zm = np.zeros(len(z))
    for i in range(15):
        zm = zm + W[i] * Z[i]
    S = np.zeros((len(z), len(z)))
    T = np.zeros((5, len(z)))
    for i in range(1, 15):
        e = Z[i] - Z[0]
        e[1] = norm_angle(e[1])
        d = X[i] - X[0]
        d[3] = norm_angle(d[3])
        S = S + np.outer(W[i] * e, e)
        T = T + np.outer(W[i] * d, e)
    S = S + R
    K = T @ np.linalg.inv(S)
    v = np.asarray(z) - zm
    return xm + K @ v, Pm - K @ S @ K.T, v @ np.linalg.solve(S, v)


def run_track(rows, std_a=STD_A, std_yawdd=STD_YAWDD, lidar_std=(0.15, 0.15), radar_std=(0.3, 0.03, 0.3),
              threshold=THRESHOLD, init_diag=(1, 1, 1, 1, 1), start=None, nis=None):
    """rows: (sensor, timestamp_us, z) in order. Returns [(x, P)] after each row.

    ``start`` = (x, P, timestamp_us) resumes from a saved state. The squared innovation of each row
    is appended to the list ``nis``, None for a first one.
    """
    out = []
    x = P = None
    prev = None
    if start is not None:
        x, P, prev = np.asarray(start[0], float), np.asarray(start[1], float).reshape(5, 5), start[2]
    for sensor, ts, z in rows:
        far = None
        if x is None:
            x, P = first_state(sensor, z, init_diag)
        else:
            dt = (ts - prev) / 1e6
            X, xm, Pm = predict(x, P, dt, std_a, std_yawdd, threshold)
            R = np.diag(np.square(lidar_std)) if sensor == "L" else np.diag(np.square(radar_std))
            x, P, far = update(X, xm, Pm, sensor, z, R)
        prev = ts
        if nis is not None:
            nis.append(far)
        out.append((x.copy(), P.copy()))
    return out
