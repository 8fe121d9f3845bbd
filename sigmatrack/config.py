"""Filter settings.

The defaults are the constants of the constant-turn-rate-and-velocity (CTRV)
unscented Kalman filter that this library reproduces. A ``FilterConfig`` can
also be built from a row of a noise-profile table (``from_profile``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping

# Default filter constants: process noise (acceleration m/s^2, yaw
# acceleration rad/s^2), lidar noise (m, m), radar noise (m, rad, m/s),
# the yaw-rate threshold above which the turning motion branch applies, and
# the diagonal of the initial covariance.
DEFAULT_STD_A = 0.45
DEFAULT_STD_YAWDD = 0.55
DEFAULT_LIDAR_STD = (0.15, 0.15)
DEFAULT_RADAR_STD = (0.3, 0.03, 0.3)
DEFAULT_YAW_RATE_THRESHOLD = 0.001
DEFAULT_INIT_COV_DIAG = (1.0, 1.0, 1.0, 1.0, 1.0)


@dataclass(frozen=True)
class FilterConfig:
    """Noise settings of the tracker. Sigma-point count, spread and weights are fixed."""

    std_a: float = DEFAULT_STD_A
    std_yawdd: float = DEFAULT_STD_YAWDD
    lidar_std_px: float = DEFAULT_LIDAR_STD[0]
    lidar_std_py: float = DEFAULT_LIDAR_STD[1]
    radar_std_rho: float = DEFAULT_RADAR_STD[0]
    radar_std_phi: float = DEFAULT_RADAR_STD[1]
    radar_std_rho_dot: float = DEFAULT_RADAR_STD[2]
    yaw_rate_threshold: float = DEFAULT_YAW_RATE_THRESHOLD
    init_cov_diag: tuple = field(default=DEFAULT_INIT_COV_DIAG)

    def __post_init__(self):
        diag = tuple(float(v) for v in self.init_cov_diag)
        if len(diag) != 5:
            raise ValueError(f"init_cov_diag needs 5 values, got {len(diag)}")
        object.__setattr__(self, "init_cov_diag", diag)

    @classmethod
    def from_profile(cls, row: Mapping) -> "FilterConfig":
        """Build a config from a noise-profile row (dict or ``Row``)."""
        get = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            std_a=float(get["std_a"]),
            std_yawdd=float(get["std_yawdd"]),
            lidar_std_px=float(get["lidar_std_px"]),
            lidar_std_py=float(get["lidar_std_py"]),
            radar_std_rho=float(get["radar_std_rho"]),
            radar_std_phi=float(get["radar_std_phi"]),
            radar_std_rho_dot=float(get["radar_std_rho_dot"]),
            yaw_rate_threshold=float(get["yaw_rate_threshold"]),
            init_cov_diag=tuple(get["init_cov_diag"]),
        )

    def as_vector(self) -> list:
        """Flat parameter vector in the order the vectorised step reads it."""
        return [
            self.std_a,
            self.std_yawdd,
            self.yaw_rate_threshold,
            self.lidar_std_px,
            self.lidar_std_py,
            self.radar_std_rho,
            self.radar_std_phi,
            self.radar_std_rho_dot,
            *self.init_cov_diag,
        ]


DEFAULT_CONFIG = FilterConfig()
