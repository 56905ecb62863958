"""Jobs that read inputs, apply operators and publish tables to a store."""
