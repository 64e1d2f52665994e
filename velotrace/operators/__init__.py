"""DataFrame operators of the trip job: dedupe, movement, ids, zones, enrichment, reports."""
