"""Study configuration."""

from __future__ import annotations

from dataclasses import dataclass, field

from wardcast.functions.lengths import CLASS_THRESHOLDS, ClassEdges

# Observation windows, in hours, that a study compares.
CANDIDATE_WINDOWS = (6, 24, 48, 72)


@dataclass(frozen=True)
class CohortRules:
    """Cohort inclusion criteria. A ``limit`` of 0 or None keeps every qualifying stay."""

    min_hours: int = 24
    max_days: int = 60
    limit: int | None = None

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 0:
            raise ValueError(f"limit must not be negative, got {self.limit}")


@dataclass(frozen=True)
class FeatureRules:
    """Settings for building model features from aggregates and demographics."""

    age_cap: float = 90.0
    max_missing: float = 0.6
    max_missing_labs: float = 0.8
    measured_flags: bool = True
    statistics: tuple[str, ...] = ("mean", "min", "max", "std", "count")

    def __post_init__(self) -> None:
        if (
            not 0
            < len(self.statistics)
            == len(set(self.statistics) & set(FeatureRules.statistics))
        ):
            raise ValueError(
                f"statistics must be different ones of {FeatureRules.statistics}, got {self.statistics}"
            )


@dataclass(frozen=True)
class SplitRules:
    """Settings for the patient-level train/test split and cross-validation."""

    test_share: float = 0.2
    folds: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.test_share < 1:
            raise ValueError(f"test_share must lie in [0, 1), got {self.test_share}")
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, got {self.folds}"
            )


@dataclass(frozen=True)
class ClusterConfig:
    """Clustering settings: candidate cluster counts, number of initializations and silhouette sample size."""

    counts: tuple[int, ...] = (2, 3, 4, 5, 6)
    starts: int = 10
    silhouette_sample: int = 5_000


@dataclass(frozen=True)
class StudyConfig:
    """All settings that affect a study's results, apart from the input tables and the models."""

    window_hours: int = 24
    include_labs: bool = True
    seed: int = 42
    cohort: CohortRules = field(default_factory=CohortRules)
    features: FeatureRules = field(default_factory=FeatureRules)
    split: SplitRules = field(default_factory=SplitRules)
    clusters: ClusterConfig = field(default_factory=ClusterConfig)
    class_edges: ClassEdges = CLASS_THRESHOLDS
    use_cache: bool = True

    def __post_init__(self) -> None:
        if self.window_hours <= 0:
            raise ValueError(f"window_hours must be positive, got {self.window_hours}")
        if not 0 < self.class_edges.short < self.class_edges.medium:
            raise ValueError(
                f"class edges must be positive and ascending, got {tuple(self.class_edges)}"
            )
