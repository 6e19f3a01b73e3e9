"""Structured Streaming jobs that keep the enrolment state and module headcounts current."""
