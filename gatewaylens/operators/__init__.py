"""DataFrame operators: cleaning, filters, reports, sessions and data checks."""
