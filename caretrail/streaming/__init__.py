"""Structured Streaming jobs over the raw extracts."""

from caretrail.streaming.jobs import (
    stream_claim_upsert,
    stream_exception_status,
    stream_monthly_claim_totals,
    stream_visit_quarantine,
)

__all__ = ["stream_claim_upsert", "stream_exception_status", "stream_monthly_claim_totals",
           "stream_visit_quarantine"]
