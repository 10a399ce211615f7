"""DataFrame operators: cleaning, summaries, reconciliation, checks, reports and analytics."""
