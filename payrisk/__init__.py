"""Payment profiling, risk features, model training and scoring on Apache Spark."""
