"""All parameters that affect results, with their defaults and valid ranges."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields, is_dataclass, replace
from typing import Any

# Valid ranges for the z-score threshold (inclusive) and the sum of the risk weights (must be positive).
Z_THRESHOLD_RANGE = (1.0, 20.0)
MAX_WEIGHT_SUM = 2.0


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class SpikeSettings:
    """Settings for detecting spikes: sustained rises above both the rolling and the cycle-to-date baselines."""

    z_threshold: float = 5.0
    pct_over_baseline: float = 0.20
    min_duration_sec: float = 1.0
    window_sec: float = 10.0

    def __post_init__(self) -> None:
        low, high = Z_THRESHOLD_RANGE
        _require(
            low <= self.z_threshold <= high,
            f"z_threshold must lie in [{low:g}, {high:g}]",
        )
        _require(self.min_duration_sec > 0, "min_duration_sec must be positive")
        _require(self.window_sec > 0, "window_sec must be positive")


@dataclass(frozen=True)
class DriftSettings:
    """Settings for detecting drift: current above its EWMA baseline by more than slack `k` plus threshold `h`."""

    ewma_alpha: float = 0.1
    cusum_k: float = 0.5
    cusum_h: float = 5.0
    reset_on_shutdown: bool = True
    tuning_quantile: float = 0.95

    def __post_init__(self) -> None:
        _require(
            0 < self.ewma_alpha < 1, "ewma_alpha must lie strictly between 0 and 1"
        )
        _require(0 <= self.tuning_quantile <= 1, "tuning_quantile must lie in [0, 1]")


@dataclass(frozen=True)
class DropoutSettings:
    """Settings for detecting dropouts: sustained periods of near-zero current."""

    near_zero_amp: float = 0.5
    min_duration_sec: float = 2.0

    def __post_init__(self) -> None:
        _require(self.min_duration_sec > 0, "min_duration_sec must be positive")


@dataclass(frozen=True)
class ShapeSettings:
    """Settings for resampling cycles to a fixed length and comparing them with the mean of recent cycles."""

    normalize_points: int = 100
    template_window_cycles: int = 20
    min_template_cycles: int = 5
    warn_quantile: float = 0.10
    crit_quantile: float = 0.05

    def __post_init__(self) -> None:
        _require(self.normalize_points >= 2, "normalize_points must be at least 2")
        _require(
            1 <= self.min_template_cycles <= self.template_window_cycles,
            "min_template_cycles must lie between 1 and template_window_cycles",
        )
        _require(
            0 <= self.crit_quantile <= self.warn_quantile <= 1,
            "need 0 <= crit_quantile <= warn_quantile <= 1",
        )


@dataclass(frozen=True)
class ModelSettings:
    """Settings for segment models: input features, Isolation Forest hyperparameters and severity quantiles."""

    features: tuple[str, ...] = (
        "mean",
        "std",
        "rise_time",
        "skew",
        "kurtosis",
        "fft_energy",
        "duration_sec",
        "max",
    )
    trees: int = 200
    sample_size: int = 256
    seed: int = 42
    contamination: float = 0.01
    warn_quantile: float = 0.50
    crit_quantile: float = 0.10

    def __post_init__(self) -> None:
        _require(len(self.features) > 0, "at least one feature is needed")
        _require(
            self.trees >= 1 and self.sample_size >= 2,
            "a forest needs a tree and two samples per tree",
        )
        _require(0 <= self.contamination <= 0.5, "contamination must lie in [0, 0.5]")
        _require(
            0 <= self.crit_quantile <= self.warn_quantile <= 1,
            "need 0 <= crit_quantile <= warn_quantile <= 1",
        )


@dataclass(frozen=True)
class RiskWeights:
    """The weight of each detector in a reading's risk score."""

    spike: float = 0.6
    drift: float = 0.3
    shape: float = 0.2
    model: float = 0.1
    dropout: float = 0.0

    def __post_init__(self) -> None:
        total = math.fsum(astuple(self))
        _require(
            0 < total <= MAX_WEIGHT_SUM,
            f"risk weights must sum to a value in (0, {MAX_WEIGHT_SUM:g}]",
        )


@dataclass(frozen=True)
class RiskSettings:
    """Settings for combining detector results into a risk score and raising alerts from it."""

    weights: RiskWeights = RiskWeights()
    smoothing_sec: float = 5.0
    spike_override: bool = True
    alert_threshold: float = 0.3
    max_alerts_per_hour: int = 5

    def __post_init__(self) -> None:
        _require(self.smoothing_sec > 0, "smoothing_sec must be positive")
        _require(
            self.max_alerts_per_hour >= 0, "max_alerts_per_hour must not be negative"
        )


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a detection run.

    `cycle_column` names the column whose value changes at each cycle boundary. Set it to `cycle_segment_id`
    for motors whose counter wraps or resets: segments, split on `cycle_counter`, are then treated as cycles.
    """

    sampling_sec: float = 0.5
    cycle_column: str = "cycle_counter"
    shutdown_threshold_sec: float = 86_400
    medium_gap_range_sec: tuple[float, float] = (30, 300)
    drop_missing: bool = True
    inrush_mask_sec: float = 5.0
    min_segment_length: int = 5
    report_size: int = 20
    spike: SpikeSettings = SpikeSettings()
    drift: DriftSettings = DriftSettings()
    dropout: DropoutSettings = DropoutSettings()
    shape: ShapeSettings = ShapeSettings()
    model: ModelSettings = ModelSettings()
    risk: RiskSettings = RiskSettings()

    def __post_init__(self) -> None:
        _require(self.sampling_sec > 0, "sampling_sec must be positive")
        _require(self.report_size >= 0, "report_size must not be negative")

    def samples(self, seconds: float) -> int:
        """Convert `seconds` to a sample count at the nominal rate. Windows are row-based, not time-based."""
        return math.ceil(seconds / self.sampling_sec)

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with nested overrides applied, such as `{"spike": {"z_threshold": 3}}`."""
        return _apply_overrides(self, overrides)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(section)})
    _require(
        not unknown_keys,
        f"Unknown settings for {type(section).__name__}: {', '.join(unknown_keys)}",
    )
    values = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(section, name)) and isinstance(value, Mapping):
            values[name] = _apply_overrides(getattr(section, name), value)
        else:
            values[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **values)


DEFAULTS = Settings()
