"""DataFrame-to-DataFrame steps: staging, team-matches, features, labels and reports."""
