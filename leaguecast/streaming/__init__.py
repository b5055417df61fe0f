"""Structured Streaming jobs that keep the current-load table and its reports up to date."""
