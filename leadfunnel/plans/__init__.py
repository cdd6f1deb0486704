"""Multi-step batch jobs. Each writes to an output directory and is idempotent."""
