"""DataFrame -> DataFrame operators used by the tier jobs and reports."""
