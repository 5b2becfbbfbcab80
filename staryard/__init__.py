"""staryard: a Spark warehouse for package-download and code-repository activity.

Two event logs (package downloads and repository events) are reduced to daily
counts, landed as daily files, loaded incrementally into raw tables, modelled
as star schemas with surrogate keys, merged per project and day, audited and
published as one consistent version.  Every step is a Spark DataFrame job.
"""

__version__ = "0.1.0"
