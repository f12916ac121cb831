"""Feature engineering stages, implemented as `pyspark.ml` estimators and persistable models."""
