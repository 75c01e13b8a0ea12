"""DataFrame -> DataFrame operators over bars, indicators, watchlists and audit rows."""
