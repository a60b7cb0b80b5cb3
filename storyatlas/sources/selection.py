"""File filters that select a job's inputs and prune directories before they are listed.

Scraper output grows by one directory per day for years, while a daily job or backfill needs only a few of those days.
"""

import re
from dataclasses import dataclass
from datetime import date

from storyatlas.execution import register_pickle_by_value

register_pickle_by_value(__name__)

_DATED_FOLDER = re.compile(r"(?<=/)[0-9]{4}-[0-9]{2}-[0-9]{2}(?=/)")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. Either bound may be omitted."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The first day, {self.first}, comes after the last, {self.last}."
            )

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last


@dataclass(frozen=True)
class Selection:
    """A filter for files under ``base`` whose names end in ``suffix``. All paths are absolute.

    With ``days``, a file must be under a ``yyyy-MM-dd`` directory in that range. The outermost date directory below
    ``base`` determines the date of everything in it. Non-date directories are always searched, so a date misfiled
    under the wrong year is still found, and disjoint ranges never select the same file.
    """

    base: str
    suffix: str = ""
    days: DateRange | None = None

    @classmethod
    def at(
        cls, root: str, is_file: bool, suffix: str = "", days: DateRange | None = None
    ) -> "Selection":
        """Create a selection for a directory, or for a single file whose relative path then includes its parent."""
        return cls(
            root.rsplit("/", 2)[0] if is_file else root.rstrip("/"), suffix, days
        )

    def wants(self, path: str, is_dir: bool) -> bool:
        """Return whether a file matches the filter, or a directory may contain matching files."""
        if not (is_dir or path.endswith(self.suffix)):
            return False
        if self.days is None:
            return True
        date_dir = self.dated_folder(f"{path}/" if is_dir else path)
        return date_dir[1] in self.days if date_dir else is_dir

    def dated_folder(self, path: str) -> tuple[str, date] | None:
        """Return the outermost date directory below ``base`` and its date, skipping invalid dates like 2023-02-30."""
        for match in _DATED_FOLDER.finditer(path, len(self.base)):
            try:
                return path[: match.end()], date.fromisoformat(match[0])
            except ValueError:
                continue
        return None
