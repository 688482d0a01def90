"""The named queries of the library, for the command line and the tests.

Each maps a name to a function of ``(spark, data_dir)`` that reads the tables
it needs from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meteoscope.plans import cities, extract, hypothesis, nearby, readings, records, steps, summary, visitors

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "extract_daily": extract.extract_daily,
    "extract_daily_all_years": extract.extract_daily_all_years,
    "city_climate_summary": summary.city_climate_summary,
    "raw_to_city_summary": summary.raw_to_city_summary,
    "station_means": summary.station_means,
    "gap_filled_daily": summary.gap_filled_daily,
    "yearly_station_means": summary.yearly_station_means,
    "city_year_climate_long": summary.city_year_climate_long,
    "station_climate_summary": summary.station_climate_summary,
    "country_climate_summary": summary.country_climate_summary,
    "daily_json_roundtrip": summary.daily_json_roundtrip,
    "summary_attrition": summary.summary_attrition,
    "visitor_rank_correlation": hypothesis.visitor_rank_correlation,
    "scan_observations_csv": steps.scan_observations_csv,
    "scan_stations_csv": steps.scan_stations_csv,
    "scan_daily_json": summary.daily_json_roundtrip,
    "scan_summary_json": steps.scan_summary_json,
    "sink_json_gzip": summary.daily_json_roundtrip,
    "sink_predictions_csv": visitors.visitor_predictions,
    "sink_text_report": steps.sink_text_report,
    "cache_observations": steps.cache_observations,
    "filter_known_station": steps.filter_known_station,
    "filter_date_range": steps.filter_date_range,
    "filter_quality_flag": steps.filter_quality_flag,
    "filter_elements": steps.filter_elements,
    "filter_year": steps.filter_year,
    "drop_incomplete_rows": steps.drop_incomplete_rows,
    "project_columns": steps.project_columns,
    "drop_columns": steps.drop_columns,
    "derive_and_rename": steps.derive_and_rename,
    "join_stations_broadcast": extract.extract_daily,
    "join_group_mean_left": summary.gap_filled_daily,
    "join_yearly_means": steps.join_yearly_means,
    "join_years_multikey": summary.city_climate_summary,
    "pivot_elements": readings.station_day_pivot,
    "pick_one_reading": steps.pick_one_reading,
    "yearly_means": summary.yearly_station_means,
    "distinct_city_rows": steps.distinct_city_rows,
    "impute_group_mean": summary.gap_filled_daily,
    "parse_date": steps.parse_date,
    "extract_year": steps.extract_year,
    "null_fallback": steps.null_fallback,
    "scale_units": hypothesis.city_series,
    "log_precipitation": hypothesis.city_series,
    "linear_regression": steps.linear_regression,
    "normality_test": steps.normality_test,
    "two_sample_ttest": steps.two_sample_ttest,
    "train_test_split": visitors.holdout_split,
    "standard_scale": visitors.standardized_features,
    "random_forest_fit": visitors.visitor_forest_fit,
    "model_pipeline": visitors.visitor_forest_fit,
    "r2_score": visitors.visitor_model_holdout_r2,
    "predict_rows": visitors.visitor_predictions,
    "station_day_pivot": readings.station_day_pivot,
    "element_pivot_all_codes": readings.element_pivot_all_codes,
    "daily_temperature_anomalies": readings.daily_temperature_anomalies,
    "rolling_week_tmax": readings.rolling_week_tmax,
    "missing_station_days": readings.missing_station_days,
    "monthly_station_climate": readings.monthly_station_climate,
    "station_year_coverage": readings.station_year_coverage,
    "temperature_inconsistencies": readings.temperature_inconsistencies,
    "station_element_inventory": readings.station_element_inventory,
    "out_of_range_readings": readings.out_of_range_readings,
    "quality_flag_profile": readings.quality_flag_profile,
    "station_line_skew": readings.station_line_skew,
    "approx_heavy_stations": readings.approx_heavy_stations,
    "approx_distinct_stations_per_day": readings.approx_distinct_stations_per_day,
    "approx_station_tmax_quantiles": readings.approx_station_tmax_quantiles,
    "duplicate_readings": readings.duplicate_readings,
    "reading_corrections": readings.reading_corrections,
    "upsert_latest_readings": readings.upsert_latest_readings,
    "ingest_observations": readings.ingest_observations,
    "observation_rejects": readings.observation_rejects,
    "load_city_stations": cities.load_city_stations,
    "city_station_issues": cities.city_station_issues,
    "unknown_station_readings": cities.unknown_station_readings,
    "cities_without_readings": cities.cities_without_readings,
    "annual_precip_totals": cities.annual_precip_totals,
    "hottest_days_per_city": cities.hottest_days_per_city,
    "city_climate_ranks": cities.city_climate_ranks,
    "city_series": hypothesis.city_series,
    "hypothesis_report": hypothesis.hypothesis_report,
    "hypothesis_report_text": hypothesis.hypothesis_report_text,
    "regression_fitted_line": hypothesis.regression_fitted_line,
    "lowess_smooth": hypothesis.lowess_smooth,
    "approx_lowess": hypothesis.approx_lowess,
    "chart_series": hypothesis.chart_series,
    "visitor_regression_by_year": hypothesis.visitor_regression_by_year,
    "climate_normality_by_year": hypothesis.climate_normality_by_year,
    "holdout_split": visitors.holdout_split,
    "standardized_features": visitors.standardized_features,
    "visitor_forest_fit": visitors.visitor_forest_fit,
    "visitor_model_holdout_r2": visitors.visitor_model_holdout_r2,
    "visitor_predictions": visitors.visitor_predictions,
    "visitor_predictions_csv": visitors.visitor_predictions,
    "visitor_prediction_errors_by_city": visitors.visitor_prediction_errors_by_city,
    "visitor_city_holdout_r2": visitors.visitor_city_holdout_r2,
    "neighbour_filled_readings": nearby.neighbour_filled_readings,
    "station_reassignment_suggestions": nearby.station_reassignment_suggestions,
    "forest_feature_importance_by_year": visitors.forest_feature_importance_by_year,
    "score_new_readings": visitors.score_new_readings,
    "report_confidence_intervals": hypothesis.report_confidence_intervals,
    "station_breaks": records.station_breaks,
    "station_seasonal_curves": records.station_seasonal_curves,
    "coverage_by_level": records.coverage_by_level,
    "city_weather_spells": records.city_weather_spells,
    "visitor_model_tuning": visitors.visitor_model_tuning,
    "similar_weather_stations": nearby.similar_weather_stations,
    "visitor_linear_baseline": visitors.visitor_linear_baseline,
}
