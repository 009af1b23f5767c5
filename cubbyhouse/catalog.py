"""Registry of the jobs and queries that need only a source folder, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cubbyhouse.analysis import (
    applications,
    attendance,
    duplicates,
    networks,
    planning,
    queue,
    referrals,
    revisions,
    upkeep,
)
from cubbyhouse.jobs import (
    daily_lists,
    dossiers,
    export,
    loads,
    nightly,
    reconciliation,
    validation,
)
from cubbyhouse.models import acceptance, queue_forecast, wait_time
from cubbyhouse.plans.applications import first_choice, status_intervals
from cubbyhouse.plans.placements import placement_group_as_of, placement_intervals
from cubbyhouse.report import (
    calendar_links,
    dimensions,
    facts,
    model,
    overview,
    selections,
    summaries,
)

_FUNCTIONS = (
    nightly.nightly_load,
    model.report_model_load,
    validation.feed_validation,
    reconciliation.report_reconciliation,
    export.localized_export,
    loads.group_history_load,
    loads.movements_load,
    loads.applications_load,
    loads.application_details_load,
    dossiers.application_dossiers,
    placement_intervals,
    placement_group_as_of,
    status_intervals,
    first_choice,
    daily_lists.attending_list,
    daily_lists.waiting_list,
    daily_lists.unit_change_list,
    daily_lists.group_change_list,
    dimensions.calendar_dim,
    dimensions.unit_dim,
    dimensions.municipality_dim,
    dimensions.report_dictionaries,
    dimensions.last_upload,
    facts.unit_capacity,
    facts.group_occupancy,
    facts.attendance_by_age,
    facts.attendance_daily,
    facts.attendance_month_start,
    facts.attendance_by_privilege,
    facts.attendance_by_privilege_recent,
    facts.transfer_by_age,
    facts.transfer_month_start,
    facts.transfer_total,
    facts.queue_detail,
    facts.queue_month_start,
    facts.queue_pinned,
    facts.queue_status_daily,
    facts.queue_status_month_start,
    facts.queue_by_age_at_filing,
    facts.queue_by_privilege,
    facts.demand_by_wished_unit,
    facts.privilege_by_municipality,
    facts.applications_by_source,
    facts.referrals_daily,
    summaries.municipality_attendance,
    summaries.legal_entity_occupancy,
    summaries.age_category_fit,
    summaries.privilege_report,
    summaries.queue_status_alignment,
    overview.unit_day_overview,
    overview.period_rollup,
    overview.date_unit_bridge,
    calendar_links.school_year_attendance,
    selections.selected_queue,
    selections.selection_states,
    applications.open_applications_daily,
    applications.application_funnel,
    applications.applicant_cube,
    applications.first_seen_numbers,
    applications.wildcard_note_search,
    attendance.child_timeline,
    attendance.attendance_flow_balance,
    revisions.attendance_as_reported,
    revisions.queue_as_reported,
    attendance.overfull_group_spells,
    attendance.place_availability,
    attendance.most_pressed_units,
    queue.queue_positions,
    queue.queue_flow_balance,
    queue.queue_trend,
    queue.approx_waiting_children,
    queue.approx_wait_quantiles,
    queue.place_allocation,
    referrals.referral_outcomes,
    referrals.referral_overtakes,
    referrals.wait_time_stats,
    referrals.referral_chances,
    planning.group_change_demand,
    planning.intake_outlook,
    upkeep.stale_applications,
    upkeep.status_entry_lag,
    upkeep.enrolment_placement_audit,
    duplicates.duplicate_children,
    networks.transfer_flows,
    networks.mutual_transfer_pairs,
    networks.co_wished_units,
    networks.transfer_areas,
    networks.exchange_circles,
    wait_time.wait_time_model,
    acceptance.referral_acceptance_model,
    queue_forecast.queue_forecast,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    function.__name__: function for function in _FUNCTIONS
}
