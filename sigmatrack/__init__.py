"""sigmatrack: lidar and radar sensor fusion and object tracking on Apache Spark.

Sensor lines are parsed and validated with native column expressions; every
object's position, speed, heading and turn rate is estimated with an unscented
Kalman filter under a constant-turn-rate-and-velocity motion model, for many
objects in parallel, over batch DataFrames or Structured Streaming with state
that survives a restart.
"""

from .config import DEFAULT_CONFIG, FilterConfig

__all__ = ["DEFAULT_CONFIG", "FilterConfig"]
