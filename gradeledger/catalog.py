"""Registry of the jobs, streams and warehouse tables exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gradeledger.plans import (
    advising,
    corrected,
    first_write,
    honors,
    ingest,
    lookup,
    operations,
    records,
    upkeep,
    versioned,
)
from gradeledger.sources import tables
from gradeledger.sources.tables import Table
from gradeledger.streaming import grade_stores, monitoring, responses, timeline
from gradeledger.streaming.job import StreamJob

_JOBS = (
    ingest.stage_portal_responses,
    ingest.response_envelopes,
    ingest.html_grade_rows,
    ingest.response_headers,
    ingest.session_programs,
    ingest.grade_row_rejects,
    ingest.strict_session_verdicts,
    ingest.ingest_funnel,
    ingest.staged_rule_violations,
    ingest.staged_dedup,
    ingest.session_audit_append,
    ingest.error_log_append,
    versioned.standard_end_to_end,
    versioned.standard_transform,
    versioned.standard_transform_restart,
    versioned.bronze_load,
    versioned.bronze_replay_sessions,
    versioned.silver_history,
    versioned.semestral_grades,
    versioned.academic_years,
    versioned.silver_history_upsert,
    versioned.semestral_grades_upsert,
    versioned.touched_students_refresh,
    versioned.silver_unnest,
    versioned.semestral_grades_from_silver,
    versioned.load_semester_changes,
    versioned.semester_change_feed,
    first_write.inverted_end_to_end,
    first_write.inverted_transform,
    first_write.first_write_load,
    first_write.account_upsert,
    first_write.student_metrics,
    first_write.student_history,
    first_write.outstanding_terms,
    first_write.request_categories,
    first_write.term_backfill_plan,
    first_write.watermark_repair,
    first_write.level_corrections,
    first_write.portal_fetch_savings,
    corrected.bronze_load_corrected,
    corrected.bronze_repair,
    corrected.semestral_grades_corrected,
    corrected.academic_years_corrected,
    upkeep.warehouse_bootstrap,
    upkeep.legacy_store_migration,
    records.latest_grade_versions,
    records.changed_grades,
    records.grade_version_history,
    records.miscounted_attempts,
    records.grades_as_of,
    records.extract_differences,
    records.stale_semester_rows,
    records.stale_year_rows,
    records.student_year_scaffold,
    records.generation_reconciliation,
    records.honors_changes,
    records.displaced_grades,
    records.ignored_regrades,
    records.frozen_metrics,
    records.compression_ratio,
    honors.student_report_export,
    honors.legacy_report_export,
    lookup.result_page_lookup,
    honors.honors_list,
    honors.honors_eligibility,
    honors.provisional_honors,
    honors.honors_rates,
    honors.awards_summary,
    honors.program_rankings,
    honors.honors_streaks,
    honors.approx_average_cutoffs,
    operations.session_metrics,
    operations.portal_outages,
    operations.error_signatures,
    operations.session_errors,
    operations.request_record_age,
    operations.approx_active_students,
    operations.approx_latency_quantiles,
    operations.approx_heavy_students,
    advising.subject_outcomes,
    advising.retake_outcomes,
    advising.cohort_progression,
    advising.subject_difficulty,
    advising.subject_families,
    advising.next_term_average_forecast,
    advising.failure_risk_scores,
    advising.student_profile_clusters,
    responses.stream_responses_to_gold,
    grade_stores.stream_inverted_transform,
    timeline.stream_grade_timeline,
    monitoring.stream_account_watermarks,
    monitoring.stream_request_completion,
    monitoring.stream_portal_health,
)

_STREAMS = (
    grade_stores.standard_transform_job,
    grade_stores.first_write_job,
    grade_stores.inverted_transform_job,
    responses.responses_to_gold_job,
    timeline.grade_timeline_job,
    monitoring.account_watermarks_job,
    monitoring.request_completion_job,
    monitoring.portal_health_job,
)

_STORED_TABLES = (
    tables.STAGING,
    tables.BRONZE,
    tables.SILVER_HISTORY,
    tables.SEMESTRAL_GRADES,
    tables.ACADEMIC_YEARS,
    tables.SEMESTER_CHANGES,
    tables.FIRST_WRITES,
    tables.STUDENT_ACCOUNTS,
    tables.STUDENT_METRICS,
    tables.STUDENT_HISTORY,
    tables.ATTEMPT_VERSIONS,
    tables.REPAIRED_VERSIONS,
    tables.CORRECTED_SEMESTERS,
    tables.CORRECTED_YEARS,
    tables.SESSION_AUDIT,
    tables.ERROR_AUDIT,
    tables.LOAD_AUDIT,
    tables.REJECTED_PAGE_ROWS,
    tables.REJECTED_CELLS,
    tables.REJECTED_SESSIONS,
    tables.REJECTED_GRADES,
    tables.RULE_VIOLATIONS,
    tables.UNLEVELED_GRADES,
    tables.UNMIGRATED_GRADES,
    tables.REJECTED_SEMESTERS,
    tables.REJECTED_METRICS,
    tables.REJECTED_CORRECTED_SEMESTERS,
    tables.RECEIVED_GRADES,
    tables.RECEIVED_DAYS,
    tables.RECEIVED_RESPONSES,
    tables.VERSIONED_SESSIONS,
    grade_stores.SESSION_TERMS,
    responses.SESSION_TIMES,
    responses.SESSION_GRADES,
    responses.CURRENT_GRADES,
    responses.CURRENT_SEMESTERS,
    responses.REJECTED_CURRENT_SEMESTERS,
    timeline.GRADE_OBSERVATIONS,
    timeline.GRADE_TIMELINE,
    monitoring.ACCOUNT_WATERMARKS,
    monitoring.SESSION_EVENTS,
    monitoring.REQUEST_COMPLETION,
    monitoring.PORTAL_HEALTH,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
STREAMS: dict[str, Callable[..., StreamJob]] = {
    factory.__name__.removesuffix("_job"): factory for factory in _STREAMS
}
TABLES: dict[str, Table] = {table.name: table for table in _STORED_TABLES}
