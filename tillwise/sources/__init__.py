"""Read input tables and persist results, models and job progress to shared storage."""
