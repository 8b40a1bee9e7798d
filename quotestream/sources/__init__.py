"""Readers: stored tables, the quote topic (batch or stream) and the quote API."""
