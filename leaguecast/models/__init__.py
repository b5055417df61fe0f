"""Model inputs, splits, fills, fitting, scoring, storage and evaluation."""
