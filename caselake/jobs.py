"""Registry of jobs that read a directory of tables, keyed by name for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from caselake.plans.accounts import access, changes, sessions
from caselake.plans.analysis import progress, reach, usage
from caselake.plans.dashboard import feeds, panels, publishing, stored_view
from caselake.plans.exchange import json_exports, layout
from caselake.plans.intake import reporting, requests, uploads
from caselake.plans.lookups import pick_lists, search
from caselake.plans.matching import clients, repeats, staff
from caselake.plans.models import disengagement, forecasts, referrals, scores, segments
from caselake.plans.quality import checks, rebuild, sampling
from caselake.plans.recovery import replay
from caselake.plans.reports import outcomes, pack, services
from caselake.plans.upkeep import deletes, edits, keys, merges
from caselake.streaming import assessments as assessment_streams
from caselake.streaming import contacts as contact_streams
from caselake.streaming import requests as request_streams

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "reports": (
        services.service_detail,
        services.services_per_client,
        services.services_by_type,
        services.services_by_staff_role,
        services.monthly_service_trend,
        services.duration_by_service_type,
        outcomes.outcome_by_housing_status,
        outcomes.latest_outcome,
        outcomes.declining_outcomes,
        outcomes.client_summary,
        pack.run_report_pack,
    ),
    "dashboard": (
        feeds.org_monthly_feed,
        feeds.program_monthly_feed,
        feeds.org_monthly_view,
        feeds.program_monthly_view,
        feeds.staff_caseload,
        panels.filtered_program_preview,
        panels.program_contact_totals,
        panels.org_trend,
        panels.dashboard_filter_options,
        publishing.dashboard_refresh,
        publishing.export_org_monthly_csv,
        publishing.export_program_monthly_csv,
        stored_view.refresh_late_months,
    ),
    "lookups": (
        pick_lists.active_programs,
        pick_lists.active_staff,
        pick_lists.list_services,
        pick_lists.distinct_service_types,
        pick_lists.entry_form_lookups,
        search.search_clients,
        search.search_clients_batch,
    ),
    "quality": (
        checks.check_required_columns,
        checks.check_declared_values,
        checks.check_ranges,
        checks.check_unique_keys,
        checks.check_foreign_keys,
        checks.data_quality_summary,
        rebuild.rebuild_reporting_database,
        sampling.audit_sample,
    ),
    "intake": (
        requests.create_clients,
        requests.create_keyed_clients,
        requests.record_contacts,
        uploads.import_clients_csv,
        uploads.import_contacts_csv,
        uploads.append_assessment_batches,
        reporting.load_contacts_into_reporting,
    ),
    "upkeep": (
        edits.update_clients,
        edits.upsert_clients_by_key,
        edits.housing_status_history,
        deletes.delete_events_cascade,
        deletes.delete_clients,
        deletes.delete_staff_restrict,
        keys.rekey_clients,
        keys.renumber_events_and_staff,
        keys.resolve_rekey_chains,
        merges.merge_duplicate_clients,
    ),
    "recovery": (replay.replay_request_log,),
    "accounts": (
        access.users_with_roles,
        access.access_review,
        access.denied_requests,
        changes.register_users,
        changes.apply_logins,
        sessions.audit_request_sign_ins,
    ),
    "exchange": (
        json_exports.exchange_outcomes_json,
        json_exports.export_case_files,
        layout.write_clustered_tables,
        layout.write_link_access_paths,
    ),
    "analysis": (
        reach.unduplicated_service_cube,
        reach.rolling_client_reach,
        reach.cohort_retention,
        reach.program_overlap,
        reach.approx_program_reach,
        usage.care_episodes,
        usage.top_clients_per_program,
        usage.approx_duration_percentiles,
        usage.service_bundles,
        usage.staff_monthly_workload,
        usage.wait_to_first_service,
        usage.crisis_follow_up,
        progress.program_outcome_change,
        progress.services_between_assessments,
        progress.score_at_contact,
        progress.declining_client_outreach,
        progress.overdue_assessments,
    ),
    "matching": (
        clients.client_identity_clusters,
        clients.duplicate_client_pairs,
        repeats.duplicate_contacts,
        repeats.repeated_uploads,
        staff.similar_caseloads,
        staff.staff_handoff_rank,
    ),
    "models": (
        scores.predict_next_score,
        disengagement.predict_disengagement,
        segments.segment_clients,
        forecasts.forecast_program_contacts,
        referrals.recommend_programs,
    ),
    "streaming": (
        request_streams.stream_record_contacts,
        request_streams.stream_contacts_into_feeds,
        request_streams.stream_client_updates,
        request_streams.stream_failed_logins,
        contact_streams.stream_org_monthly,
        contact_streams.stream_staff_caseload,
        assessment_streams.stream_declining_outcomes,
        assessment_streams.stream_assessment_follow_up,
    ),
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
