"""Constants and run settings of the warehouse."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Installer names that mark mirror syncs rather than real downloads.
MIRROR_INSTALLERS = ("bandersnatch",)

# Repository event types that carry activity measures.
ACTIVITY_EVENT_TYPES = ("ForkEvent", "PullRequestEvent", "PushEvent")

# Prefix of repository API URLs in the repository event log.
REPO_URL_PREFIX = "https://api.codehub.example/repos/"

# Labels of the unknown members and of a missing repository owner.
UNKNOWN_INSTALLER = "Unknown installer"
UNKNOWN_PYTHON_VERSION = "Unknown python version"
UNKNOWN_OWNER = "Unknown"
UNKNOWN_COUNTRY = "Unknown country"

# Number of day chunks stored with every fact row.
DAY_CHUNKS = 11

# Landed daily file names, relative to a YYYY/MM/DD folder.
DOWNLOAD_FILE = "pypi/downloads-v2.csv.gz"
REPO_ACTIVITY_FILE = "github/repo-activity-v1.csv.gz"


@dataclass(frozen=True)
class RunSettings:
    """Dates of one warehouse run.

    The calendar runs from ``first_day`` through the day before ``run_day``.
    Dates are passed in, never read from the clock, so a rerun is repeatable.
    """

    first_day: dt.date = dt.date(2024, 1, 1)
    run_day: dt.date = dt.date(2024, 3, 12)

    @property
    def last_day(self) -> dt.date:
        return self.run_day - dt.timedelta(days=1)


DEFAULT_RUN = RunSettings()
