"""Column expressions: synthetic draws, cleaning and enrichment, report measures."""
