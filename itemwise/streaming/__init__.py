"""Incremental ingest of response batches, and answers kept current, as they are delivered."""

from itemwise.streaming.answers import current_answers, follow_answers, read_answers
from itemwise.streaming.ingest import ingest_deliveries

__all__ = ["current_answers", "follow_answers", "ingest_deliveries", "read_answers"]
