"""Immutable job settings.

The defaults are the thresholds the detection rules are tuned for: hourly
windows, a z-score spike threshold of 2, saturation at a 95th percentile of
85, a level shift of one standard deviation between the last three windows of
a day and the three before, and a 28-row rolling frame for daily statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    # Window granularity in minutes; must divide a day so windows align to UTC midnight.
    window_minutes: int = 60
    # Days of stored windows that form a run's baseline.
    baseline_days: int = 28
    # Spike: |z| at or above this value.
    z_threshold: float = 2.0
    # Saturation: p95 of a *_percent metric at or above this value.
    saturation_p95: float = 85.0
    # Level shift: |mean(last n) - mean(previous n)| >= k * sigma of the day.
    level_shift_k: float = 1.0
    level_shift_windows: int = 3
    # Divisor used in place of a zero standard deviation.
    zero_std_epsilon: float = 1e-9
    # Daily rolling frame (rows, including the current one) and its minimum count.
    rolling_rows: int = 28
    rolling_min_values: int = 7
    # Relative rank error of the opt-in approximate percentiles.
    approx_relative_error: float = 0.01

    def __post_init__(self):
        if self.window_minutes <= 0 or (24 * 60) % self.window_minutes:
            raise ValueError("window_minutes must divide 1440 so windows align to UTC midnight")
        if self.level_shift_windows <= 0:
            raise ValueError("level_shift_windows must be positive")

    @property
    def window_micros(self) -> int:
        return self.window_minutes * 60 * 1_000_000

    def with_window(self, minutes: int) -> "Settings":
        return replace(self, window_minutes=minutes)


DEFAULT = Settings()
