"""DataFrame operators, grouped by domain: ingest, catalogue, meals, search,
quality and metering."""
