"""Lead scoring on Spark: ingestion, cleaning, profiling, training, scoring, drift monitoring and retraining."""

__version__ = "0.1.0"
