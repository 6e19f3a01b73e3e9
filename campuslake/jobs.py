"""Catalogue of the college jobs by name.

Every job takes ``(spark, root)``, where ``root`` is the extract folder
holding one ``<table>.parquet`` per input, plus optional keyword
parameters (most take ``as_of``).  Run one from the command line with
``python -m campuslake <job> <root>``.
"""

from __future__ import annotations

from campuslake.streaming import enrolment_state
from campuslake.plans import (
    analytics, attendance, availability, calendar, catalogue, census, enrolments, learners, people, progress, quality, refresh, report,
    risk, teaching, timetable,
)

JOBS = {
    "learner_enrolment_report": report.learner_enrolment_report,
    "current_academic_year": calendar.current_academic_year,
    "planning_horizon": calendar.planning_horizon,
    "learner_cohort": learners.learner_cohort,
    "time_at_address": learners.time_at_address,
    "missing_address_dates": learners.missing_address_dates,
    "learner_contacts": learners.learner_contacts,
    "current_applications": learners.current_applications,
    "application_answers": learners.application_answers,
    "first_programme_year": learners.first_programme_year,
    "cohort_demographics": learners.cohort_demographics,
    "duplicate_periodic_records": learners.duplicate_periodic_records,
    "enrolment_current_state": enrolments.enrolment_current_state,
    "enrolment_academic_year": enrolments.enrolment_academic_year,
    "course_enrolments": enrolments.course_enrolments,
    "learning_aim_resolution": enrolments.learning_aim_resolution,
    "planned_hours": enrolments.planned_hours,
    "hours_by_study_year": enrolments.hours_by_study_year,
    "learners_without_courses": enrolments.learners_without_courses,
    "orphan_course_enrolments": enrolments.orphan_course_enrolments,
    "aim_catalogue_gaps": enrolments.aim_catalogue_gaps,
    "tlevel_missing_hours": enrolments.tlevel_missing_hours,
    "current_teachers": teaching.current_teachers,
    "staff_appointments": teaching.staff_appointments,
    "staff_appointment_mismatches": teaching.staff_appointment_mismatches,
    "current_teacher_classes": teaching.current_teacher_classes,
    "current_activities": teaching.current_activities,
    "teacher_activity_levels": teaching.teacher_activity_levels,
    "level_group_activity_counts": teaching.level_group_activity_counts,
    "teacher_class_activities": teaching.teacher_class_activities,
    "teacher_class_activities_class_only": teaching.teacher_class_activities_class_only,
    "teacher_class_load": teaching.teacher_class_load,
    "week_pattern_expansion": timetable.week_pattern_expansion,
    "week_pattern_reference_map": timetable.week_pattern_reference_map,
    "activity_occurrences": timetable.activity_occurrences,
    "activity_headcount": timetable.activity_headcount,
    "activity_headcount_all_modules": timetable.activity_headcount_all_modules,
    "slot_occurrence_match": timetable.slot_occurrence_match,
    "slot_occurrence_match_half_open": timetable.slot_occurrence_match_half_open,
    "teacher_timetable_refresh": timetable.teacher_timetable_refresh,
    "staff_week_timetable": timetable.staff_week_timetable,
    "teacher_weekly_hours": timetable.teacher_weekly_hours,
    "teacher_clashes": timetable.teacher_clashes,
    "slot_utilisation": timetable.slot_utilisation,
    "learner_weekly_timetable": timetable.learner_weekly_timetable,
    "input_key_check": quality.input_key_check,
    "enrolment_quarantine": quality.enrolment_quarantine,
    "status_transitions": quality.status_transitions,
    "unknown_codes_report": quality.unknown_codes_report,
    "unknown_activity_staff": quality.unknown_activity_staff,
    "module_headcount": analytics.module_headcount,
    "approx_module_headcount": analytics.approx_module_headcount,
    "programme_enrolment_summary": analytics.programme_enrolment_summary,
    "withdrawal_rate_by_level": analytics.withdrawal_rate_by_level,
    "planned_hours_by_programme": analytics.planned_hours_by_programme,
    "planned_hours_quantiles": analytics.planned_hours_quantiles,
    "programme_course_map": analytics.programme_course_map,
    "application_conversion": analytics.application_conversion,
    "modules_without_activities": analytics.modules_without_activities,
    "co_teaching_groups": analytics.co_teaching_groups,
    "withdrawal_risk_model": risk.withdrawal_risk_model,
    "enrolment_change_stream": enrolment_state.enrolment_change_stream,
    "live_module_headcount_stream": enrolment_state.live_module_headcount_stream,
    "enrolment_history": enrolments.enrolment_history,
    "published_version_prune": enrolments.published_version_prune,
    "learners_missing_from_report": quality.learners_missing_from_report,
    "college_reports_refresh": refresh.college_reports_refresh,
    "census_report_changes": census.census_report_changes,
    "lesson_cover_options": availability.lesson_cover_options,
    "unavoidable_module_clashes": availability.unavoidable_module_clashes,
    "team_meeting_times": availability.team_meeting_times,
    "activities_missing_from_timetable": timetable.activities_missing_from_timetable,
    "retention_curve": progress.retention_curve,
    "course_paths": progress.course_paths,
    "learners_on_site": attendance.learners_on_site,
    "college_catalogue": catalogue.college_catalogue,
    "duplicate_learners": people.duplicate_learners,
}
