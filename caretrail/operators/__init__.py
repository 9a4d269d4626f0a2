"""DataFrame-to-DataFrame operators: cleaning, quality, star schema, reports, model."""
