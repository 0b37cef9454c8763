"""The near-incident classifier: features, kernel SVM on Spark, evaluation and persistence."""
