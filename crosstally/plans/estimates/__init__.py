"""Low-cost approximate aggregations over the largest feeds, using bounded-size sketches."""
