"""Spark jobs for a further-education college's enrolment and timetable records.

``campuslake.jobs.JOBS`` names every job; each takes a Spark session and an
extract folder (one Parquet table per input).  See the README for the
layout: ``sources`` (schemas, reading, publishing), ``functions`` (column
expressions), ``operators`` (reusable DataFrame operators), ``plans`` (the
jobs) and ``streaming`` (the streaming jobs).
"""
