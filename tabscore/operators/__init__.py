"""DataFrame -> DataFrame operators: deduplication, cleaning, encoding and scaling,
fitting, model scoring, feature vectors, statistics, evaluation metrics, ranks and
keyed histories. None of them knows the churn columns; `tabscore.plans.churn` does."""
