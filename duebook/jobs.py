"""Registry of all jobs, grouped by subject area."""

from duebook.models.clusters import borrower_clusters
from duebook.models.cure_propensity import cure_propensity_model
from duebook.models.default_risk import default_risk_model, default_score_gains
from duebook.models.reject_inference import (
    reject_inference_check,
    reject_inference_model,
)
from duebook.plans.applications.conversion import approval_to_first_loan
from duebook.plans.applications.funnel import (
    daily_funnel,
    daily_funnel_by_person,
    daily_funnel_outcomes,
)
from duebook.plans.applications.velocity import application_velocity
from duebook.plans.audits.agreement import (
    loan_balance_reconciliation,
    manager_assignment_conflicts,
)
from duebook.plans.audits.gaps import snapshot_gaps
from duebook.plans.audits.keys import source_key_audit, source_link_audit
from duebook.plans.audits.names import organization_name_variants
from duebook.plans.collection.recovery import instalment_recovery
from duebook.plans.collection.spells import (
    customer_overdue_spells,
    daily_overdue_history,
    orders_while_overdue,
)
from duebook.plans.collection.worklists import (
    collection_worklists,
    overdue_weekly_changes,
)
from duebook.plans.customers.breakdowns import (
    credit_utilisation_risk,
    org_risk_rollup,
    segment_delinquency,
)
from duebook.plans.customers.profile import customer_risk_profile
from duebook.plans.customers.retention import repeat_borrowing_cohorts
from duebook.plans.customers.totals import repayments_by_order, repayments_by_user
from duebook.plans.extracts.applications import (
    applicants_by_product,
    application_completeness,
    application_stages,
    applications_per_customer,
    approvals_by_channel,
    product_applications,
    product_lifetimes,
    product_reclassifications,
    segment_approvals,
)
from duebook.plans.extracts.book import (
    active_borrowers,
    book_totals,
    customer_exposure_export,
    large_exposures_by_order_type,
    loans_on_day,
    maturity_by_first_loan_month,
    month_end_book,
    overdue_amounts_by_order_type,
    overdue_customers_by_order_type,
    principal_by_loan_kind,
    write_off_candidates,
)
from duebook.plans.extracts.customers import (
    available_credit,
    credit_by_organization,
    credit_line_activity,
    credits_booked_late,
    customer_contacts,
    customers_over_limit,
    grant_delays,
    organization_chart,
    real_customers,
    recent_grants,
    sales_customer_feed,
    segmented_customers,
)
from duebook.plans.extracts.decisions import (
    decision_devices,
    decision_tokens,
    hit_bands_by_scene,
    logged_decisions,
    token_vocabulary,
    understated_hit_counts,
)
from duebook.plans.extracts.instalments import (
    arrears_by_due_month,
    customers_in_default,
    early_arrears,
    paid_instalments,
    upcoming_reminders,
)
from duebook.plans.extracts.orders import (
    average_loan_size,
    disbursement_entries,
    irregular_orders,
    lending_by_hour,
    lending_by_month,
    loans_with_district,
    order_approval_rates,
    order_journal,
    order_labels,
    overdue_loan_owners,
    overdue_rate_by_product_line,
    product_order_ledger,
)
from duebook.plans.extracts.sources import source_freshness, source_table
from duebook.plans.fraud.devices import (
    approx_frequent_devices,
    default_proximity,
    shared_device_rings,
)
from duebook.plans.fraud.manager_anomalies import manager_anomaly_scores
from duebook.plans.loads.daily import daily_report_catch_up, daily_report_run
from duebook.plans.loads.decisions import decision_features, decision_log_ingest
from duebook.plans.loads.erasure import customer_erasure
from duebook.plans.loads.snapshots import (
    loan_state_upsert,
    loan_status_history,
    snapshot_daily_load,
)
from duebook.plans.managers.books import (
    customer_manager_lookup,
    manager_customer_book,
    manager_overdue_customers,
    manager_overdue_orders,
    manager_recent_approvals,
)
from duebook.plans.managers.comparison import manager_risk_ranking, manager_tenure_risk
from duebook.plans.managers.handover import manager_book_handover
from duebook.plans.managers.overdue import overdue_accounts, overdue_accounts_export
from duebook.plans.managers.scorecard import (
    manager_borrower_roster,
    manager_scorecard,
    manager_scorecard_counted_once,
    manager_scorecard_export,
)
from duebook.plans.managers.weekly import weekly_risk_refresh
from duebook.plans.portfolio.dashboards import (
    approx_active_borrowers,
    approx_balance_quantiles,
)
from duebook.plans.portfolio.exposure import (
    exposure_concentration,
    portfolio_history,
    principal_runoff,
)
from duebook.plans.portfolio.migration import (
    lifetime_loss_projection,
    roll_rate_matrix,
    vintage_curves,
)
from duebook.plans.portfolio.rollforward import loan_book_rollforward
from duebook.plans.portfolio.sampling import loan_review_sample
from duebook.plans.portfolio.summary import (
    approved_cohort,
    portfolio_summary,
    portfolio_summary_backfill,
    snapshot_exposure,
)
from duebook.plans.portfolio.tail_risk import portfolio_loss_distribution
from duebook.plans.products.performance import first_payment_default, time_to_default
from duebook.plans.products.tracked import (
    product_delinquency_by_org,
    product_delinquency_rates,
    product_monthly_volume,
    product_orders_by_region,
)
from duebook.plans.signals.monitoring import feature_coverage, feature_drift
from duebook.plans.signals.multi_lender import (
    multi_lender_hits,
    multi_lender_monthly,
    multi_lender_monthly_numeric,
    order_latest_signal,
)
from duebook.plans.signals.screening import (
    feature_discrimination,
    feature_information_value,
    multi_lender_band_risk,
)
from duebook.streaming.alerts import stream_multi_lender_alerts
from duebook.streaming.bursts import stream_application_bursts
from duebook.streaming.exposure import stream_customer_exposure
from duebook.streaming.funnel import stream_application_funnel
from duebook.streaming.matching import stream_application_decisions
from duebook.streaming.volume import stream_order_volume

JOBS_BY_SUBJECT = {
    "portfolio": (
        approved_cohort,
        approx_active_borrowers,
        approx_balance_quantiles,
        exposure_concentration,
        lifetime_loss_projection,
        loan_book_rollforward,
        loan_review_sample,
        portfolio_history,
        portfolio_loss_distribution,
        portfolio_summary,
        portfolio_summary_backfill,
        principal_runoff,
        roll_rate_matrix,
        snapshot_exposure,
        vintage_curves,
    ),
    "applications": (
        application_velocity,
        approval_to_first_loan,
        daily_funnel,
        daily_funnel_by_person,
        daily_funnel_outcomes,
    ),
    "products": (
        first_payment_default,
        product_delinquency_by_org,
        product_delinquency_rates,
        product_monthly_volume,
        product_orders_by_region,
        time_to_default,
    ),
    "managers": (
        customer_manager_lookup,
        manager_book_handover,
        manager_borrower_roster,
        manager_customer_book,
        manager_overdue_customers,
        manager_overdue_orders,
        manager_recent_approvals,
        manager_risk_ranking,
        manager_scorecard,
        manager_scorecard_counted_once,
        manager_scorecard_export,
        manager_tenure_risk,
        overdue_accounts,
        overdue_accounts_export,
        weekly_risk_refresh,
    ),
    "collection": (
        collection_worklists,
        customer_overdue_spells,
        daily_overdue_history,
        instalment_recovery,
        orders_while_overdue,
        overdue_weekly_changes,
    ),
    "customers": (
        credit_utilisation_risk,
        customer_risk_profile,
        org_risk_rollup,
        repayments_by_order,
        repayments_by_user,
        repeat_borrowing_cohorts,
        segment_delinquency,
    ),
    "signals": (
        feature_coverage,
        feature_discrimination,
        feature_drift,
        feature_information_value,
        multi_lender_band_risk,
        multi_lender_hits,
        multi_lender_monthly,
        multi_lender_monthly_numeric,
        order_latest_signal,
    ),
    "fraud": (
        approx_frequent_devices,
        default_proximity,
        manager_anomaly_scores,
        shared_device_rings,
    ),
    "loads": (
        customer_erasure,
        daily_report_catch_up,
        daily_report_run,
        decision_features,
        decision_log_ingest,
        loan_state_upsert,
        loan_status_history,
        snapshot_daily_load,
    ),
    "audits": (
        loan_balance_reconciliation,
        manager_assignment_conflicts,
        organization_name_variants,
        snapshot_gaps,
        source_key_audit,
        source_link_audit,
    ),
    "extracts": (
        active_borrowers,
        applicants_by_product,
        application_completeness,
        application_stages,
        applications_per_customer,
        approvals_by_channel,
        arrears_by_due_month,
        available_credit,
        average_loan_size,
        book_totals,
        credit_by_organization,
        credit_line_activity,
        credits_booked_late,
        customer_contacts,
        customer_exposure_export,
        customers_in_default,
        customers_over_limit,
        decision_devices,
        decision_tokens,
        disbursement_entries,
        early_arrears,
        grant_delays,
        hit_bands_by_scene,
        irregular_orders,
        large_exposures_by_order_type,
        lending_by_hour,
        lending_by_month,
        loans_on_day,
        loans_with_district,
        logged_decisions,
        maturity_by_first_loan_month,
        month_end_book,
        order_approval_rates,
        order_journal,
        order_labels,
        organization_chart,
        overdue_amounts_by_order_type,
        overdue_customers_by_order_type,
        overdue_loan_owners,
        overdue_rate_by_product_line,
        paid_instalments,
        principal_by_loan_kind,
        product_applications,
        product_lifetimes,
        product_order_ledger,
        product_reclassifications,
        real_customers,
        recent_grants,
        sales_customer_feed,
        segment_approvals,
        segmented_customers,
        source_freshness,
        source_table,
        token_vocabulary,
        understated_hit_counts,
        upcoming_reminders,
        write_off_candidates,
    ),
    "streaming": (
        stream_application_bursts,
        stream_application_decisions,
        stream_application_funnel,
        stream_customer_exposure,
        stream_multi_lender_alerts,
        stream_order_volume,
    ),
    "models": (
        borrower_clusters,
        cure_propensity_model,
        default_risk_model,
        default_score_gains,
        reject_inference_check,
        reject_inference_model,
    ),
}

JOBS = {
    job.__name__: job
    for subject_jobs in JOBS_BY_SUBJECT.values()
    for job in subject_jobs
}
