"""DataFrame operators: aggregates, range layouts and bounded-error sketches."""
