"""clinicflow: Spark jobs and reports over a weight-management clinic chain's operational tables.

The package turns order, billing, booking, pharmacy and reading tables into the reports a clinic
chain runs every night: medication history, revenue attribution, measurement timelines,
first-visit conversion and treatment renewal rates, plus the billing, member and streaming jobs
they are built from. Every job is a function from DataFrames (or a table folder) to a DataFrame;
Spark plans and distributes the work.
"""

__version__ = "0.1.0"
