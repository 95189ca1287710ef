"""Immutable run settings: thresholds, window sizes and model parameters."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Detector method names accepted for power-only sites.
ISO_FOREST = "ISO_FOREST"
STATISTICAL = "STATISTICAL"
METHODS = (ISO_FOREST, STATISTICAL)


@dataclass(frozen=True)
class Settings:
    """All tunable values of a fleet run. Comparisons using them are strict."""

    # Data root: every listed path starts with it. None detects it as the
    # prefix of each path up to and including the first ``root_marker``.
    data_root: str | None = None
    root_marker: str = "/sites/"

    # File selection (matched against the file name only).
    production_suffix: str = ".csv"
    excluded_name_words: tuple[str, ...] = ("wind_ts", "outliers", "CLEANED", "timeseries_weather")
    stored_weather_name: str = "timeseries_weather.csv"
    metadata_name: str = "park_info.json"
    output_suffix: str = "_CLEANED.csv"

    # Site metadata.
    default_capacity_mw: float = 10.0

    # Physical rules.
    negative_mw: float = -0.1
    over_capacity_factor: float = 1.1
    cut_in_ws: float = 3.5
    no_wind_mw: float = 0.5
    high_output_factor: float = 0.3

    # Rolling envelope and frozen-sensor test.
    window: int = 60
    buffer_mw: float = 1.5
    sigma_hybrid: float = 5.0
    sigma_forest: float = 4.5
    sigma_statistical: float = 3.5
    frozen_window: int = 60
    frozen_std: float = 0.0001
    frozen_floor_mw: float = 0.1
    # Rows per rolling block; a site longer than this is split into several
    # window tasks with overlapping edges, so no site is one giant task.
    rolling_block_rows: int = 200_000

    # Routing.
    hybrid_year: int | None = 2023
    min_overlap: int = 24
    min_complete_hours: int = 100
    min_forest_rows: int = 100
    isolated_method: str = ISO_FOREST

    # Isolation forests.
    contamination: float = 0.04
    max_samples: int = 256
    hybrid_trees: int = 200
    hybrid_seed: int = 42
    isolated_trees: int = 100
    isolated_seed: int = 50
    # Rows per scoring task; larger sites are scored in several chunks.
    score_chunk_rows: int = 500_000

    # Forecast grids.
    forecast_prefix: str = "ecmwf_"

    # Reports.
    aligned_worst_week: bool = False

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def isolated_mode(self) -> str:
        """Mode label of power-only detection; an unknown method is an error."""
        if self.isolated_method not in METHODS:
            raise ValueError(
                f"unknown isolated method {self.isolated_method!r}; expected one of {METHODS}"
            )
        return f"ISOLATED_{self.isolated_method}"

    def isolated_sigma(self) -> float:
        self.isolated_mode()
        return self.sigma_statistical if self.isolated_method == STATISTICAL else self.sigma_forest


DEFAULT = Settings()
