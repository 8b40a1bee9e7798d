"""Structured Streaming jobs: landing the topic exactly once and live views."""
