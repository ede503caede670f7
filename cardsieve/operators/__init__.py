"""DataFrame operators: labelling, watchlist matching, skew-safe joins, reports and exports."""
