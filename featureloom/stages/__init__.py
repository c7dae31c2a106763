"""``pyspark.ml`` estimators and models. They are fitted on training data only and support persistence."""
