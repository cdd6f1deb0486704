"""Load, clean, validate and analyse marketing leads and their funnel history on Apache Spark."""
