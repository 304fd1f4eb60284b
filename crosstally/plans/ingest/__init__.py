"""Ingest paid conversions into the analytics table from raw hits or report files."""
