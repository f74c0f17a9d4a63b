"""Job registry, keyed by name. A job takes a session, a data directory and optional parameters, and returns a DataFrame.

Common job parameters:

``data_dir``
    The input table directory, or a mapping from table name to path.
``as_of``
    The inclusive cutoff date. Its month is the *open* month, and later usage and billing are ignored.
``output_dir``
    The output table directory. A later run with the same directory overwrites the tables or resumes from them.
``prices``
    The price in dollars per credit at each service level.
``cadence``
    The streaming trigger: whether to process available data and stop or keep running, and the micro-batch size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterline.plans.billing import close, prices, reconciliation, spend
from meterline.plans.forecasts import accuracy, formulas, learned
from meterline.plans.ingest import arrivals, loading, quality, rollup
from meterline.plans.messages import chat, delivery, diagnosis, requests
from meterline.plans.reports import as_written, backfill, daily, migration, revisions
from meterline.plans.storage import databases, growth
from meterline.plans.usage import behaviour, fleet, patterns, rankings, savings, trends
from meterline.streaming import alerts, redelivery, restatements, sessions, totals

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        daily.account_report,
        daily.name_report,
        daily.refresh_report_tables,
        daily.credit_report,
        backfill.report_backfill,
        revisions.report_revisions,
        as_written.account_trend_as_written,
        as_written.name_trend_as_written,
        as_written.storage_trend_as_written,
        migration.report_tables_as_written,
        migration.messages_as_written,
        migration.legacy_report_differences,
        chat.account_messages,
        chat.name_messages,
        chat.paged_name_messages,
        chat.daily_notification_run,
        delivery.post_chat_messages,
        delivery.rehearse_chat_posts,
        requests.request_messages,
        requests.handle_requests,
        requests.reassemble_run_messages,
        requests.report_request_bodies,
        diagnosis.missed_report_days,
        diagnosis.request_failure_reasons,
        diagnosis.unserved_accounts,
        loading.load_metering_exports,
        loading.merge_metering_exports,
        loading.merge_billing_restatements,
        loading.metering_latest_rows,
        rollup.incremental_daily_rollup,
        quality.source_quality_checks,
        quality.source_freshness,
        quality.late_row_revisions,
        arrivals.completeness_by_run_hour,
        arrivals.source_daily_volume,
        prices.credit_price,
        prices.service_level_history,
        prices.cost_at_daily_price,
        prices.price_volume_split,
        spend.organization_billed_trend,
        spend.billed_spend_rollup,
        spend.monthly_spend_pivot,
        spend.monthly_spend_growth,
        spend.rolling_run_rate,
        reconciliation.metered_vs_billed,
        reconciliation.billed_cost_allocation,
        close.month_end_close,
        trends.monthly_usage,
        trends.service_type_trend,
        trends.new_and_stopped_names,
        trends.renamed_entity_trend,
        trends.mtd_running_curve,
        rankings.top_cost_movers,
        rankings.top_accounts_by_forecast,
        rankings.credit_concentration,
        patterns.hour_of_week_profile,
        patterns.monthly_peak_hours,
        patterns.daily_credit_spikes,
        savings.cloud_services_overhead,
        savings.dormant_storage_accounts,
        savings.warehouse_merge_candidates,
        fleet.approx_credit_quantiles,
        fleet.approx_active_names,
        fleet.approx_heavy_accounts,
        fleet.approx_peer_percentile,
        behaviour.usage_level_shifts,
        behaviour.load_profile_clusters,
        behaviour.usage_anomaly_scores,
        databases.database_storage_trend,
        databases.storage_missing_prior,
        growth.storage_daily_filled,
        growth.storage_size_forecast,
        growth.robust_database_growth,
        formulas.reconciled_name_forecast,
        formulas.weekday_forecast,
        formulas.smoothed_forecast,
        accuracy.forecast_backtest,
        accuracy.forecast_method_errors,
        learned.learned_month_end_forecast,
        learned.forecast_intervals,
        learned.overrun_risk,
        redelivery.stream_daily_credits,
        totals.stream_sliding_burn,
        totals.stream_account_report,
        totals.stream_effective_price,
        totals.stream_request_messages,
        sessions.stream_activity_sessions,
        alerts.stream_prior_month_alerts,
        restatements.stream_restated_spend,
    )
}
