"""Parameters of the feeder analytics, as frozen dataclasses with their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Span:
    """Closed hourly span that the hourly tables cover (start and end hours included)."""

    start: dt.datetime = dt.datetime(2024, 6, 1, 0, 0)
    end: dt.datetime = dt.datetime(2024, 8, 31, 23, 0)

    @property
    def hours(self) -> int:
        return int((self.end - self.start).total_seconds() // 3600) + 1


@dataclass(frozen=True)
class NetworkParams:
    """Constants of the bus and line tables."""

    load_scale: float = 3.0
    # Rank bands of load buses (1-based, inclusive): solar, EV, heavy and medium bands.
    solar_ranks: tuple[int, int] = (26, 42)
    ev_ranks: tuple[int, int] = (43, 50)
    n_storage: int = 5
    heavy_max_rank: int = 25
    medium_max_rank: int = 60
    # Defaults of the circuit records.
    code_r1: float = 0.1
    code_x1: float = 0.1
    code_r0: float = 0.2
    code_x0: float = 0.2
    unknown_code_impedance: float = 0.1
    inline_impedance: float = 0.001
    line_length: float = 0.001
    line_phases: int = 3
    norm_amps: float = 400.0
    switch_r1_max: float = 0.01
    switch_length_max: float = 0.01
    power_factor: float = 0.9
    default_kv_base: float = 4.16


@dataclass(frozen=True)
class EstimationParams:
    """Constants of the hourly load, solar, EV and storage estimates."""

    default_latitude: float = 33.45
    ev_charger_kw: float = 7.2
    ev_adoption: float = 0.08
    ev_2030_factor: float = 3.5
    ev_2035_factor: float = 5.625
    weekend_ev_shift_hours: int = 2
    pv_area_m2: float = 44.4
    pv_efficiency: float = 0.18
    pv_derating: float = 0.85
    pv_temp_coeff: float = 0.004
    battery_kw: float = 5.0
    storage_discharge_kw: float = 4.5
    storage_idle_kw: float = -0.05
    storage_charge_threshold: float = 0.3
    # Net load omits storage; the heat variant adds it with this sign.
    heat_storage_sign: float = 1.0


@dataclass(frozen=True)
class PlanningParams:
    """Thresholds of the planning reports."""

    dispatch_pct: float = 20.0
    monitor_pct: float = 10.0
    watch_pct: float = 5.0
    focus_day: dt.date = dt.date(2024, 7, 9)
    evening_hours: tuple[int, int] = (17, 21)
    ramp_hours: tuple[int, int] = (12, 18)
    priority_pct: tuple[float, float, float] = (5.0, 15.0, 30.0)
    dispatch_hours_for_upgrade: int = 100
    thermal_cap_pct: float = 200.0


@dataclass(frozen=True)
class SplitParams:
    """Chronological split boundaries: train before val_start, val before test_start."""

    val_start: dt.datetime = dt.datetime(2024, 8, 4)
    test_start: dt.datetime = dt.datetime(2024, 8, 18)


@dataclass(frozen=True)
class ScenarioParams:
    """What-if settings: a heat interval with its temperature rise and an EV growth factor."""

    heat_start: dt.datetime = dt.datetime(2024, 7, 8)
    heat_end: dt.datetime = dt.datetime(2024, 7, 21)
    heat_delta_f: float = 8.0
    heat_boost: float = 0.35
    heat_mult_cap: float = 1.5
    ev_factor: float = 2.75
    alert_threshold_pct: float = 90.0
    top_k: int = 20


@dataclass(frozen=True)
class Params:
    span: Span = field(default_factory=Span)
    network: NetworkParams = field(default_factory=NetworkParams)
    estimation: EstimationParams = field(default_factory=EstimationParams)
    planning: PlanningParams = field(default_factory=PlanningParams)
    split: SplitParams = field(default_factory=SplitParams)
    scenario: ScenarioParams = field(default_factory=ScenarioParams)


DEFAULT = Params()
