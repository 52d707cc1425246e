"""Batch analytics for league match data on Spark: Bronze, Silver, Gold, protected tables and run log."""
