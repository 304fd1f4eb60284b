"""Traffic reports over raw hits: metrics aggregated by dimensions, per view."""
