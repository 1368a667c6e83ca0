"""End-to-end plans: the analysis itself and the jobs built on it."""
