"""Rating models and classifiers that are fitted and applied on Spark."""
