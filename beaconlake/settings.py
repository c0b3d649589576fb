"""Resolve job settings and validate that the required ones are present.

Jobs never read the system clock, so reruns are deterministic. Timestamps are either passed as
arguments or set in environment variables, e.g. BEACONLAKE_AS_OF=2031-05-01T12:00.
"""

import os
from collections.abc import Sequence
from datetime import datetime


class MissingSettingsError(ValueError):
    """Raised when a job is started without its required settings."""


def require_settings(**settings: object) -> None:
    """Raise a single error listing every setting that is None or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise MissingSettingsError(f"missing settings: {', '.join(missing)}")


def get_env_setting(name: str) -> str | None:
    return os.environ.get(f"BEACONLAKE_{name.upper()}")


def resolve_time_setting(name: str, override: datetime | None = None) -> datetime:
    """Return `override` if provided, otherwise the timestamp from the environment."""
    return override or resolve_time_list_setting(name)[0]


def resolve_time_list_setting(
    name: str, override: Sequence[datetime] | None = None
) -> Sequence[datetime]:
    """Return `override` if provided, otherwise comma-separated timestamps from the environment."""
    if override is not None:
        return override
    env_value = get_env_setting(name)
    require_settings(**{name: env_value})
    return [datetime.fromisoformat(part.strip()) for part in env_value.split(",")]
