"""The college jobs, by area: calendar, learners, enrolments, the enrolment
report, teaching, timetable, data quality, planning aggregates and the
withdrawal-risk model.  ``plans/sql`` holds DuckDB statements that state what
many of the jobs return, used to test them."""
