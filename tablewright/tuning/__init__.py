"""Model selection: search spaces, cross-validation and resumable Bayesian search."""
