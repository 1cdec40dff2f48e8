"""Sources: stored tables, the series catalog, chunk index and payload mirror, holiday files."""
