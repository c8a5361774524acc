"""Registry of data lake analyses, mapping each name to its function and input readers.

Time-based analyses read as much history as they need, and their results are then filtered to the
requested date range. The others aggregate over the requested range as a whole.
"""

from functools import partial

from hazeline.audits import layers, raw, responses, runs, volumes
from hazeline.cli.context import Context
from hazeline.models import (
    apportionment,
    filling,
    forecast,
    kriging,
    mixtures,
    profiles,
)
from hazeline.operators import changes, constraints, documents, zones
from hazeline.plans import load
from hazeline.reports import (
    compliance,
    coverage,
    distributions,
    exposure,
    network,
    quantiles,
    summaries,
    timelines,
    trends,
)
from hazeline.spatial import locations, maps, neighbourhood, stand_ins, travel

_RAW = Context.documents
_RUNS = Context.runs
_TABLE = Context.readings
_MONTHS = Context.whole_months
_ALL = Context.whole_table
_READINGS_WITH_PREVIOUS_DAY = partial(Context.readings, days_before=1)
_READINGS_WITH_BASELINE = partial(Context.readings, days_before=network.BASELINE_DAYS)

ANALYSES = {
    "fetch_reliability": (responses.fetch_reliability, Context.responses),
    "infer_raw_schema": (responses.field_census, Context.responses),
    "scan_raw_json": (documents.scan_responses, Context.responses),
    "late_landings": (raw.late_landings, _RAW),
    "cleaning_audit": (raw.cleaning_audit, _RAW),
    "key_conflicts": (raw.key_conflicts, _RAW),
    "batch_day_spill": (raw.batch_day_spill, _RAW),
    "clean_in_site_zones": (zones.clean_in_site_zones, _RAW, Context.locations),
    "constraint_violations": (constraints.count_violations, _RUNS),
    "cast_failure_audit": (layers.cast_failures, Context.run_texts),
    "approx_heavy_sites": (volumes.heavy_sites, _RUNS),
    "rerun_differences": (runs.rerun_differences, _RUNS),
    "reading_revision_history": (changes.revision_history, _RUNS),
    "load_change_feed": (load.preview_load, _RUNS, Context.whole_table),
    "reconcile_layers": (layers.reconcile_layers, _RAW, _RUNS, _TABLE),
    "refetch_plan": (coverage.refetch_plan, _ALL),
    "reading_gaps": (coverage.reading_gaps, _ALL),
    "stuck_values": (coverage.stuck_values, _ALL),
    "regional_outages": (network.regional_outages, _ALL),
    "daily_value_drift": (network.daily_value_drift, _READINGS_WITH_BASELINE),
    "daily_site_summary": (summaries.daily_site_summary, _TABLE),
    "aqi_category_rollup": (summaries.category_rollup, _TABLE, Context.locations),
    "worst_sites_daily": (summaries.worst_sites_daily, _TABLE),
    "weekly_profile": (summaries.weekly_profile, _TABLE),
    "rolling_means": (timelines.rolling_means, _READINGS_WITH_PREVIOUS_DAY),
    "fill_hourly_series": (timelines.fill_hourly_series, _ALL),
    "poor_air_episodes": (timelines.poor_air_episodes, _ALL),
    "ozone_daily_peaks": (exposure.ozone_daily_peaks, _READINGS_WITH_PREVIOUS_DAY),
    "nowcast_pm25": (exposure.nowcast_pm25, _READINGS_WITH_PREVIOUS_DAY),
    "limit_exceedances": (compliance.limit_exceedances, _TABLE, Context.bands),
    "dominant_pollutant": (compliance.dominant_pollutant, _TABLE, Context.bands),
    "monthly_percentiles": (distributions.monthly_percentiles, _MONTHS),
    "approx_pollutant_quantiles": (quantiles.pollutant_quantiles, _TABLE),
    "spike_outliers": (distributions.spike_outliers, _MONTHS),
    "clipped_baselines": (distributions.clipped_baselines, _TABLE),
    "site_trends": (trends.site_trends, _TABLE),
    "level_shifts": (trends.level_shifts, _TABLE),
    "daily_grid_map": (maps.daily_grid_map, _TABLE),
    "smog_events": (maps.smog_events, _ALL),
    "match_sites_to_locations": (locations.match_sites, _TABLE, Context.locations),
    "merge_nearby_locations": (locations.merge_nearby, Context.locations),
    "nearest_sites": (stand_ins.nearest_sites, _TABLE),
    "fill_from_neighbours": (stand_ins.fill_from_neighbours, _ALL),
    "neighbour_check": (neighbourhood.neighbour_check, _TABLE),
    "pollution_travel_lags": (travel.travel_lags, _TABLE),
    "pollutant_correlations": (mixtures.pollutant_correlations, _TABLE),
    "pollutant_components": (mixtures.principal_components, _TABLE),
    "unusual_mixtures": (mixtures.unusual_mixtures, _ALL),
    "forecast_next_day": (forecast.forecast_next_day, Context.history),
    "impute_pm25": (filling.impute_pm25, _ALL),
    "predict_missing_aqi": (filling.predict_missing_aqi, _ALL),
    "cluster_site_profiles": (profiles.cluster_profiles, _TABLE),
    "source_apportionment": (apportionment.apportion_sources, _TABLE),
    "kriged_map": (kriging.kriged_map, _TABLE),
}

# Start and end time columns used to filter analyses that read beyond the requested date range.
RESULT_TIME_COLUMNS = {
    "refetch_plan": ["local_date"],
    "reading_gaps": ["gap_start", "gap_end"],
    "stuck_values": ["first_ts", "last_ts"],
    "regional_outages": ["first_hour", "last_hour"],
    "daily_value_drift": ["local_date"],
    "rolling_means": ["ts_local"],
    "fill_hourly_series": ["hour_start"],
    "poor_air_episodes": ["first_hour", "last_hour"],
    "ozone_daily_peaks": ["local_date"],
    "nowcast_pm25": ["hour_start"],
    "spike_outliers": ["ts_local"],
    "smog_events": ["first_date", "last_date"],
    "fill_from_neighbours": ["hour_start"],
    "unusual_mixtures": ["ts_local"],
    "impute_pm25": ["ts_local"],
    "predict_missing_aqi": ["ts_local"],
}
