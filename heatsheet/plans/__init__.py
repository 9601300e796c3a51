"""Season plans: the cleaned tables, the reporting views, the reports and the jobs."""
