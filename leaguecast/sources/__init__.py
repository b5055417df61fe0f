"""Reading the raw tables and season files, and publishing derived tables."""
