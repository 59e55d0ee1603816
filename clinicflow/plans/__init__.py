"""The clinic jobs and reports, one module per domain.

Each public job takes a `Tables` (declared-schema reads of one folder) plus parameters and
returns a DataFrame; nothing is collected to the driver.
"""
