"""DataFrame-to-DataFrame operators: scoring, staging, marts, history, merge, quality, reports."""
