"""Registry of job entry points, keyed by name."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from wardflow.plans.changes.blood import (
    blood_stock_by_day,
    classify_blood_components,
    load_blood_components,
)
from wardflow.plans.changes.deaths import register_deaths
from wardflow.plans.changes.feed import (
    change_feed_gaps,
    changed_fields_audit,
    latest_change_per_row,
)
from wardflow.plans.changes.field_rules import guard_fields_by_rules
from wardflow.plans.changes.guards import (
    guard_immutable_rows,
    validate_allowed_values,
    validate_death_date,
)
from wardflow.plans.changes.persons import apply_person_changes
from wardflow.plans.changes.phones import clean_and_load_phones
from wardflow.plans.chat.confirmations import (
    confirmation_outcomes,
    message_delivery_funnel,
    reply_cancellation_intent,
)
from wardflow.plans.chat.conversations import conversation_sessions
from wardflow.plans.chat.history import (
    message_history,
    message_history_all_phones,
    message_search_by_patient,
)
from wardflow.plans.chat.quality import message_log_quality
from wardflow.plans.chat.received import (
    approx_frequent_texts,
    flatten_received_messages,
)
from wardflow.plans.chat.search import message_search_by_pattern
from wardflow.plans.chat.topics import message_topics
from wardflow.plans.identity.duplicates import (
    duplicate_patient_clusters,
    inherit_identity_from_duplicates,
)
from wardflow.plans.identity.merging import merge_duplicate_patients
from wardflow.plans.identity.resolution import identity_conflicts
from wardflow.plans.identity.routine import (
    identity_register_update,
    identity_report_archive,
    identity_run_report,
    identity_scheduled_runs,
    resolve_missing_identity,
)
from wardflow.plans.inpatients.backlog import pending_request_backlog
from wardflow.plans.inpatients.consistency import service_record_inconsistencies
from wardflow.plans.inpatients.discharge import (
    discharge_blockers_dashboard,
    discharge_delay_causes,
    inpatient_discharge_view,
    length_of_stay_forecast,
)
from wardflow.plans.inpatients.readmissions import readmissions_within_30_days
from wardflow.plans.inpatients.wards import daily_ward_census, ward_transfer_flows
from wardflow.plans.integration.bookings import (
    integrate_appointments,
    integration_error_log,
)
from wardflow.plans.integration.cancellations import (
    apply_cancellations,
    rebooking_after_cancellation,
)
from wardflow.plans.integration.enrolment import enrol_referred_patients
from wardflow.plans.integration.intake import (
    stored_cancellation_intake,
    take_in_booking_files,
    take_in_cancellation_files,
)
from wardflow.plans.integration.lookups import lookup_requests, send_lookups
from wardflow.plans.integration.matching import (
    match_patients_by_name,
    write_back_matched_patients,
)
from wardflow.plans.integration.numbering import assign_appointment_numbers
from wardflow.plans.integration.patients import integrate_patients
from wardflow.plans.integration.reconciliation import integration_reconciliation
from wardflow.plans.integration.work_lists import locate_patients_by_tax_number
from wardflow.plans.outreach.mailings import mail_from_catalog
from wardflow.plans.outreach.reminders import appointment_reminders
from wardflow.plans.outreach.routing import email_address_directory, route_messages
from wardflow.plans.outreach.rule_tables import collect_recipients, send_by_rule_tables
from wardflow.plans.purchasing.alerts import rejected_brand_alerts
from wardflow.plans.purchasing.evaluations import (
    brand_status_history,
    orders_placed_while_rejected,
    rejected_item_substitutes,
)
from wardflow.plans.purchasing.pending import (
    pending_orders_by_brand,
    pending_orders_by_supplier,
)
from wardflow.plans.reporting.boards import (
    sql_daily_board,
    sql_reception_list,
    sql_service_record_summary,
)
from wardflow.plans.scheduling.arrivals import arrival_delay_by_sector, punctuality
from wardflow.plans.scheduling.attendance import (
    daily_attendance_sheets,
    no_show_rates,
    patient_attendance_record,
)
from wardflow.plans.scheduling.conflicts import (
    bookings_outside_shifts,
    dangling_references,
    double_bookings,
)
from wardflow.plans.scheduling.deceased import deceased_open_commitments
from wardflow.plans.scheduling.estimates import (
    approx_distinct_patients,
    approx_waiting_time_percentiles,
)
from wardflow.plans.scheduling.forecasts import no_show_risk, sector_demand_forecast
from wardflow.plans.scheduling.guidance import attendance_guidance
from wardflow.plans.scheduling.methods import appointment_methods, top_methods_by_sector
from wardflow.plans.scheduling.occupancy import (
    occupancy_dashboard,
    schedule_occupancy,
    vacant_intervals,
)
from wardflow.plans.scheduling.reschedules import reschedule_chains
from wardflow.streaming.changes import (
    stream_blood_stock,
    stream_change_guards,
    stream_load_blood_components,
    stream_phone_directory,
    stream_rejected_brand_alerts,
)
from wardflow.streaming.chat import (
    stream_hourly_message_volume,
    stream_message_history,
    stream_unanswered_confirmations,
)
from wardflow.streaming.outreach import stream_route_messages
from wardflow.streaming.purchasing import stream_alerts_on_live_orders
from wardflow.streaming.registration import stream_bookings_awaiting_registration
from wardflow.streaming.scheduling import (
    stream_integrate_appointments,
    stream_place_occupancy,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        classify_blood_components,
        load_blood_components,
        blood_stock_by_day,
        latest_change_per_row,
        changed_fields_audit,
        change_feed_gaps,
        guard_immutable_rows,
        validate_allowed_values,
        guard_fields_by_rules,
        validate_death_date,
        register_deaths,
        apply_person_changes,
        clean_and_load_phones,
        confirmation_outcomes,
        message_delivery_funnel,
        reply_cancellation_intent,
        conversation_sessions,
        message_history,
        message_history_all_phones,
        message_search_by_patient,
        message_search_by_pattern,
        message_log_quality,
        flatten_received_messages,
        approx_frequent_texts,
        message_topics,
        duplicate_patient_clusters,
        inherit_identity_from_duplicates,
        merge_duplicate_patients,
        identity_conflicts,
        resolve_missing_identity,
        identity_register_update,
        identity_run_report,
        identity_scheduled_runs,
        identity_report_archive,
        pending_request_backlog,
        service_record_inconsistencies,
        inpatient_discharge_view,
        discharge_blockers_dashboard,
        discharge_delay_causes,
        length_of_stay_forecast,
        readmissions_within_30_days,
        daily_ward_census,
        ward_transfer_flows,
        integrate_appointments,
        integration_error_log,
        apply_cancellations,
        rebooking_after_cancellation,
        take_in_booking_files,
        take_in_cancellation_files,
        stored_cancellation_intake,
        lookup_requests,
        send_lookups,
        locate_patients_by_tax_number,
        match_patients_by_name,
        write_back_matched_patients,
        enrol_referred_patients,
        assign_appointment_numbers,
        integrate_patients,
        integration_reconciliation,
        appointment_reminders,
        route_messages,
        email_address_directory,
        collect_recipients,
        send_by_rule_tables,
        mail_from_catalog,
        rejected_brand_alerts,
        brand_status_history,
        orders_placed_while_rejected,
        rejected_item_substitutes,
        pending_orders_by_brand,
        pending_orders_by_supplier,
        punctuality,
        arrival_delay_by_sector,
        daily_attendance_sheets,
        patient_attendance_record,
        no_show_rates,
        double_bookings,
        bookings_outside_shifts,
        dangling_references,
        deceased_open_commitments,
        approx_distinct_patients,
        approx_waiting_time_percentiles,
        no_show_risk,
        sector_demand_forecast,
        attendance_guidance,
        appointment_methods,
        top_methods_by_sector,
        schedule_occupancy,
        occupancy_dashboard,
        vacant_intervals,
        reschedule_chains,
        sql_daily_board,
        sql_service_record_summary,
        sql_reception_list,
        stream_change_guards,
        stream_rejected_brand_alerts,
        stream_blood_stock,
        stream_load_blood_components,
        stream_phone_directory,
        stream_message_history,
        stream_hourly_message_volume,
        stream_unanswered_confirmations,
        stream_route_messages,
        stream_integrate_appointments,
        stream_place_occupancy,
        stream_alerts_on_live_orders,
        stream_bookings_awaiting_registration,
    )
}


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB reference query stored next to a job's module, if any. It assumes the job's default arguments."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
