"""Configurable thresholds and weights, with JSON serialisation."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from importlib import resources
from typing import Any, Literal, NamedTuple


class RiskWeights(NamedTuple):
    """Weight of each percentage in a site's risk score."""

    overdue: float = 0.5
    screen_failure: float = 0.3
    deviation: float = 0.2


@dataclass(frozen=True)
class Settings:
    """Settings for validation rules and report scoring.

    Attributes:
        early_visit_days: maximum days a visit may take place before its scheduled date.
        on_time_days: maximum days after its scheduled date that a completed visit counts as on time.
        lab_statuses: accepted lab statuses, after normalisation.
        extra_date_formats: fallback Spark date patterns, tried in order on strings that are not `yyyy-MM-dd`.
        tie_break: which of two equally ranked visit versions to keep, by arrival order.
        risk_weights: weights of the site risk score.
    """

    early_visit_days: int = 3
    on_time_days: int = 3
    lab_statuses: tuple[str, ...] = ("complete", "pending", "missing")
    extra_date_formats: tuple[str, ...] = ()
    tie_break: Literal["first", "latest"] = "first"
    risk_weights: RiskWeights = RiskWeights()

    def __post_init__(self) -> None:
        if self.early_visit_days < 0 or self.on_time_days < 0:
            raise ValueError("early_visit_days and on_time_days cannot be negative")
        if self.tie_break not in ("first", "latest"):
            raise ValueError(
                f"tie_break must be 'first' or 'latest', not {self.tie_break!r}"
            )
        if isinstance(self.lab_statuses, str) or isinstance(
            self.extra_date_formats, str
        ):
            raise ValueError("lab_statuses and extra_date_formats must be lists")

    def to_json(self) -> str:
        """Serialise the settings to JSON that can be parsed and passed to `from_dict`."""
        return json.dumps({**asdict(self), "risk_weights": self.risk_weights._asdict()})

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from parsed JSON. Unknown keys raise, so typos cannot silently fall back to defaults."""
        unknown_keys = set(values) - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
        if "risk_weights" in kwargs:
            kwargs["risk_weights"] = RiskWeights(**kwargs["risk_weights"])
        return cls(**kwargs)


DEFAULTS = Settings()


def parse_profiles(json_text: str) -> dict[str, Settings]:
    """Parse a JSON object that maps profile names to settings."""
    profiles = {
        name: Settings.from_dict(values)
        for name, values in json.loads(json_text).items()
    }
    if not profiles:
        raise ValueError("The configuration defines no profile")
    return profiles


def load_packaged_profiles() -> dict[str, Settings]:
    """The strict, default and lenient profiles in the package's `profiles.json`."""
    return parse_profiles(
        resources.files(__package__).joinpath("profiles.json").read_text("utf-8")
    )
