"""Statistical models. Each is fitted on a small aggregate that Spark builds in one pass over the leads."""
