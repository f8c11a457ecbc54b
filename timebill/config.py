"""Parameters that change results, frozen so a run is reproducible."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def parse_code_list(text: str | None) -> tuple[str, ...]:
    """Split a comma list, trim each item and drop empty ones."""
    if not text:
        return ()
    return tuple(item.strip() for item in text.split(",") if item.strip())


@dataclass(frozen=True)
class PostingParams:
    """Settings of one posting run.

    ``as_of`` is the zoneless clock of the run: prices in force, ledger
    dates and registration stamps all use it, so a replay of the same
    input gives the same ledgers.
    """

    paying_role: int = 4
    tag_path: str = "/Cases/"
    as_of: dt.datetime = dt.datetime(2026, 1, 1, 0, 0)
    zone: str = "UTC"
    zero_charge_codes: tuple[str, ...] = field(default_factory=lambda: parse_code_list(" ADMIN ,CALL ,"))
    use_system_currency: bool = False
    fallback_currency: str | None = None
    add_summary: bool = False
    comment_override: str | None = None
    charge_type_id: int | None = None
    language: str = "English"

    @property
    def tag_paths(self) -> tuple[str, ...]:
        """The folder path as configured and without its outer slashes."""
        bare = self.tag_path.strip("/")
        return (self.tag_path, bare) if bare != self.tag_path else (self.tag_path,)


@dataclass(frozen=True)
class SyncParams:
    """Settings of the case and catalog sync jobs."""

    tag_path: str = "/Cases/"
    case_url_prefix: str = "https://cases.example/case?num="
    tag_batch_size: int = 500
    refresh_interval_minutes: int = 5
    refresh_days: int = 14
    catalog_page_size: int = 500
    catalog_max_age: dt.timedelta = dt.timedelta(hours=24)
    language: str = "English"

    def refresh_slice_size(self, case_count: int) -> int:
        """Cases per refresh run so that all are covered within ``refresh_days``."""
        runs = (self.refresh_days * 24 * 60) // self.refresh_interval_minutes
        n = case_count // runs if runs else case_count
        if n > self.tag_batch_size:
            return self.tag_batch_size
        return max(n, 10)
