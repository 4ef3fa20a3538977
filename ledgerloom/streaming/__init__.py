"""Structured Streaming jobs for provider responses and the fact update feed.

Late records are always processed, so there are no watermarks. Results are persisted in tables, and
the state store holds only what is needed for deduplication.
"""
