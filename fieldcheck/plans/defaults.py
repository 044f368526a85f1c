"""Default report parameters used when a job is run without arguments.

The trend and ranking reports cover a quarter by default, the status
matrix and activity reports one month, and site-specific views open the
first registered site.
"""

QUARTER_START = "2026-03-01"
QUARTER_END = "2026-05-31"
MONTH_START = "2026-04-01"
MONTH_END = "2026-04-30"
AS_OF = "2026-05-31"
DEFAULT_SITE = "Kestrel Deep"
DEFAULT_DEVICE = "SPARE-POOL"
DEFAULT_MATRIX_PATTERN = "^gd-0"
DEFAULT_NOTE_SEARCH = " gd-0 "
REFRESH_CUTOFF = "2026-05-15 00:00:00"
RISK_SCORE_START = "2026-05-01"
RISK_SCORE_END = "2026-05-31"
