"""Default dates for named queries. Jobs have no default dates."""

from datetime import date, datetime

RUN_DATE = date(2024, 3, 15)
# When the collector started delivering hits. Hit-level comparisons are not possible before this.
HIT_FEED_START = datetime(2024, 3, 11)
