"""Jobs composed from the operators: consolidation, star schema, analytics, runs."""
