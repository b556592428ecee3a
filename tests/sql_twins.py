"""Mapping from jobs to their equivalent reference SQL queries."""

from tilth.plans import (
    advice,
    advice_sql,
    clustering,
    clustering_sql,
    dashboard,
    dashboard_sql,
    exploration,
    exploration_sql,
    feedback,
    feedback_sql,
    preferences,
    preferences_sql,
    requirements,
    requirements_sql,
)
from tilth.streaming import jobs as streams
from tilth.streaming import jobs_sql as streams_sql

SQL_BY_JOB = {
    exploration.explore_samples_report: exploration_sql.MEASUREMENT_DESCRIPTIONS,
    exploration.sample_overview: exploration_sql.SAMPLE_OVERVIEW,
    exploration.missing_value_counts: exploration_sql.MISSING_VALUE_COUNTS,
    exploration.crop_class_balance: exploration_sql.CLASS_BALANCE,
    exploration.measurement_correlations: exploration_sql.CORRELATIONS,
    exploration.measurement_histograms: exploration_sql.HISTOGRAMS,
    exploration.box_plot_outliers: exploration_sql.BOX_PLOT_OUTLIERS,
    exploration.out_of_range_samples: exploration_sql.OUT_OF_RANGE_READINGS,
    exploration.frequent_crop_samples: exploration_sql.FREQUENT_CROP_SAMPLES,
    exploration.region_generalization_check: exploration_sql.SITE_COVERAGE,
    requirements.build_crop_database: requirements_sql.STORED_TABLE_SIZES,
    requirements.query_crop_database: requirements_sql.SAMPLES_WITH_CROP_MEANS,
    requirements.export_crop_requirements: requirements_sql.CROP_REQUIREMENTS,
    requirements.crop_shortlists: requirements_sql.SHORTLISTS,
    requirements.crop_requirement_classes: requirements_sql.REQUIREMENT_CLASSES,
    requirements.crops_per_class: requirements_sql.CROPS_PER_CLASS,
    requirements.crop_rotation_plan: requirements_sql.ROTATION_PLAN,
    requirements.overall_requirement_ranges: requirements_sql.OVERALL_RANGES,
    requirements.suitable_crops: requirements_sql.SUITABLE_CROPS,
    requirements.similar_crops_by_nutrients: requirements_sql.NUTRIENT_SUBSTITUTES,
    requirements.similar_crops: requirements_sql.SIMILAR_CROPS,
    requirements.crop_pair_overlap: requirements_sql.RANGE_OVERLAPS,
    clustering.crop_density_outliers: clustering_sql.CROP_DENSITY_CLUSTERS,
    clustering.crop_separation_scores: clustering_sql.SEPARATION_SCORES,
    clustering.site_density_clusters: clustering_sql.SITE_DENSITY_CLUSTERS,
    preferences.train_neighbor_model: preferences_sql.USER_CONNECTIONS,
    preferences.similar_users: preferences_sql.SIMILAR_USERS,
    preferences.predict_ratings: preferences_sql.PREDICTED_RATINGS,
    preferences.recommend_unrated_crops: preferences_sql.UNRATED_CROP_SUGGESTIONS,
    advice.hybrid_recommendations: advice_sql.HYBRID_RECOMMENDATIONS,
    advice.retrain_from_feedback: advice_sql.ADVICE_BEFORE_AND_AFTER_FEEDBACK,
    advice.blended_ranking: advice_sql.BLENDED_RANKING,
    advice.top_crops_with_costs: advice_sql.TOP_CROP_COSTS,
    advice.excluded_crops: advice_sql.EXCLUDED_CROPS,
    advice.explain_recommendation: advice_sql.READING_EXPLANATIONS,
    advice.request_warnings: advice_sql.REQUEST_WARNINGS,
    advice.climate_scenarios: advice_sql.CLIMATE_SCENARIOS,
    advice.unusual_requests: advice_sql.UNUSUAL_READINGS,
    advice.recommended_crop_profiles: advice_sql.RECOMMENDED_CROP_PROFILES,
    feedback.log_interactions: feedback_sql.INTERACTION_LOG,
    feedback.log_implicit_ratings: feedback_sql.MERGED_RATING_LOG,
    feedback.log_explicit_ratings: feedback_sql.RATING_RECEIPTS,
    feedback.log_expert_feedback: feedback_sql.EXPERT_LOG,
    feedback.merge_latest_ratings: feedback_sql.LATEST_RATINGS,
    feedback.rating_log_health: feedback_sql.RATING_LOG_HEALTH,
    feedback.user_rating_history: feedback_sql.USER_RATING_HISTORY,
    feedback.user_history_summary: feedback_sql.USER_HISTORIES,
    feedback.regional_feedback: feedback_sql.ADOPTION_BY_LOCATION,
    feedback.expert_agreement_by_confidence: feedback_sql.EXPERT_AGREEMENT,
    dashboard.dashboard_measures: dashboard_sql.HEADLINE_METRICS,
    dashboard.dashboard_crop_cards: dashboard_sql.CROP_CARDS,
    streams.stream_feedback_ratings: feedback_sql.IMPLICIT_RATINGS,
    streams.stream_rating_counts: streams_sql.RATING_TOTALS,
    streams.stream_crop_requirements: streams_sql.REQUIREMENTS_BY_MEASUREMENT,
}
