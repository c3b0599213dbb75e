"""chairside: client-retention and revenue analytics for appointment businesses, on Spark.

The package turns raw report exports of a salon booking system (sales lines,
customer lists, cancellations, appointments, service summaries, staff hours and
decoded workbook sheets) into cleaned, pseudonymized tables and the reports built
on them: visits, rebooking rhythm, overdue regulars, cohort retention, revenue
and data-quality checks.

Layout:
    functions/  Column -> Column helpers (money, timestamps, name keys, title case)
    sources/    declared schemas and readers for the exports, sheet decoding
    operators/  DataFrame -> DataFrame transforms, one module per subject
    plans/      jobs that read an export folder and run the transforms
    streaming/  Structured Streaming jobs over arriving export rows
"""

from datetime import date

DEFAULT_AS_OF = date(2025, 7, 1)

__all__ = ["DEFAULT_AS_OF"]
