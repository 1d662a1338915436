"""campusflow: Spark jobs for student enrollment analytics.

The package reads raw monthly enrollment extracts and the operational
enrollment tables, cleans and enriches them, checks their quality, publishes
a star schema and computes the reports and dashboard datasets built on it.
Every job is a lazy DataFrame plan; Catalyst and adaptive execution choose
the physical strategy.
"""

import datetime as _dt

# Reporting date of the enrollment data set: reports treat it as "today".
REPORT_DATE = _dt.date(2026, 1, 1)
