"""The daily pipeline, which orchestrates ingestion, reconciliation and alerting."""
