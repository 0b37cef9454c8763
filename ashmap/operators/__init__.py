"""DataFrame-to-DataFrame operators: matching, enrichment, reports, sampling, replay, tiles."""
