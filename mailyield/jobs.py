"""Job registry that re-exports every job: ``from mailyield.jobs import offer_underperformers``."""

from mailyield.models.breaks import offer_ecpm_breaks
from mailyield.models.factors import list_offer_click_factors
from mailyield.models.lift import dkim_lift
from mailyield.models.peers import list_peer_groups
from mailyield.models.recommendations import list_offer_recommendations
from mailyield.models.revenue import planned_send_revenue_forecast, send_revenue_model
from mailyield.models.trend import affiliate_revenue_forecast
from mailyield.models.warning import offer_loss_early_warning
from mailyield.models.weights import health_score_weights
from mailyield.plans.affiliates.exposure import low_health_loss_exposure
from mailyield.plans.affiliates.health import (
    affiliate_current_health,
    affiliate_health_report,
    affiliate_monthly_trend,
    health_label_transitions,
)
from mailyield.plans.affiliates.identity import (
    affiliate_identity_groups,
    shared_affiliate_ids,
)
from mailyield.plans.affiliates.revenue import (
    affiliate_cohort_retention,
    revenue_change_drivers,
)
from mailyield.plans.content.catalog import (
    content_catalog_clean,
    offer_content_families,
    offer_content_inventory,
)
from mailyield.plans.content.usage import content_pitch_performance, unused_content
from mailyield.plans.ingest.audit import send_log_audit
from mailyield.plans.ingest.exports import export_validation, latest_export_load
from mailyield.plans.ingest.history import export_history_merge
from mailyield.plans.ingest.lookups import lookup_tables_load
from mailyield.plans.ingest.repair import send_log_repair
from mailyield.plans.ingest.restatements import (
    export_restatements,
    export_revenue_maturity,
)
from mailyield.plans.performance.creatives import creative_fatigue, creative_performance
from mailyield.plans.performance.lists import (
    delivery_drop_alerts,
    publisher_creative_history,
    publisher_offer_history,
    worst_offers_per_list,
)
from mailyield.plans.performance.offers import (
    advertiser_monthly_rollup,
    dkim_segment_comparison,
    offer_vertical_benchmark,
    offer_window_baselines,
)
from mailyield.plans.performance.sends import send_row_metrics
from mailyield.plans.performance.verticals import (
    approx_dominant_creatives,
    approx_ecpm_quantiles,
    approx_window_reach,
    vertical_click_rates,
)
from mailyield.plans.reviews.backfill import offer_flag_backfill, offer_flag_episodes
from mailyield.plans.reviews.daily import daily_review_run
from mailyield.plans.reviews.followup import (
    creative_replacements,
    flagged_watchlist,
    owner_review_digest,
)
from mailyield.plans.reviews.publishing import (
    creative_review_publish,
    offer_review_publish,
)
from mailyield.plans.reviews.register import creative_flag_register
from mailyield.plans.reviews.tuning import loss_limit_backtest
from mailyield.plans.reviews.underperformers import (
    creative_underperformers,
    offer_underperformers,
)
from mailyield.plans.reviews.upcoming import (
    upcoming_creative_regex_match,
    upcoming_creative_sends,
    upcoming_offer_sends,
)
from mailyield.plans.schedule.audit import schedule_audit
from mailyield.plans.schedule.history import (
    planned_send_last_drop,
    planned_vs_actual,
    upcoming_history_sheet,
)
from mailyield.plans.schedule.swaps import upcoming_offer_swaps
from mailyield.streaming.alerts import stream_schedule_alerts
from mailyield.streaming.flags import stream_offer_flags
from mailyield.streaming.flights import stream_creative_flights
from mailyield.streaming.health import stream_affiliate_health
from mailyield.streaming.ingest import stream_send_ingest
from mailyield.streaming.segments import stream_payout_segment_windows

_ALL_JOBS = (
    low_health_loss_exposure,
    affiliate_monthly_trend,
    affiliate_health_report,
    affiliate_current_health,
    health_label_transitions,
    shared_affiliate_ids,
    affiliate_identity_groups,
    revenue_change_drivers,
    affiliate_cohort_retention,
    content_catalog_clean,
    offer_content_inventory,
    offer_content_families,
    content_pitch_performance,
    unused_content,
    send_log_audit,
    send_log_repair,
    latest_export_load,
    export_validation,
    export_history_merge,
    lookup_tables_load,
    export_restatements,
    export_revenue_maturity,
    creative_performance,
    creative_fatigue,
    publisher_creative_history,
    publisher_offer_history,
    worst_offers_per_list,
    delivery_drop_alerts,
    offer_window_baselines,
    dkim_segment_comparison,
    offer_vertical_benchmark,
    advertiser_monthly_rollup,
    send_row_metrics,
    vertical_click_rates,
    approx_window_reach,
    approx_ecpm_quantiles,
    approx_dominant_creatives,
    offer_flag_backfill,
    offer_flag_episodes,
    daily_review_run,
    flagged_watchlist,
    creative_replacements,
    owner_review_digest,
    offer_review_publish,
    creative_review_publish,
    creative_flag_register,
    loss_limit_backtest,
    offer_underperformers,
    creative_underperformers,
    upcoming_offer_sends,
    upcoming_creative_sends,
    upcoming_creative_regex_match,
    schedule_audit,
    planned_vs_actual,
    planned_send_last_drop,
    upcoming_history_sheet,
    upcoming_offer_swaps,
    stream_schedule_alerts,
    stream_offer_flags,
    stream_creative_flights,
    stream_affiliate_health,
    stream_send_ingest,
    stream_payout_segment_windows,
    list_offer_click_factors,
    dkim_lift,
    list_peer_groups,
    list_offer_recommendations,
    send_revenue_model,
    planned_send_revenue_forecast,
    affiliate_revenue_forecast,
    offer_loss_early_warning,
    offer_ecpm_breaks,
    health_score_weights,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
