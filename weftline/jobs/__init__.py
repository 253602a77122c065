"""Jobs that read files or batches of changes and write output files or stored tables."""
