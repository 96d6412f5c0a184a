"""rollbook: a Spark-native school analytics warehouse.

The package lands attendance, gradebook and state-test extracts, reshapes their
spreadsheet-style wide sheets into long tables, builds a star schema of
students, courses, sections, graded items and dates, and publishes a
term-to-date snapshot, class summaries and a student risk dashboard.

Every model is a function from DataFrames to a DataFrame, so Catalyst sees one
logical plan per job; ``rollbook.jobs`` binds the models to tables on disk.
"""

__version__ = "0.1.0"
