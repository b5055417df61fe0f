"""Column expressions shared by the staging, feature and report jobs."""
