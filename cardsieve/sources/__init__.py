"""Inputs: stored tables, landed text files, the watchlist feed and JDBC tables."""
