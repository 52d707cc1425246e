"""Multi-table plans: refreshes, health checks, publishing and the run log."""
