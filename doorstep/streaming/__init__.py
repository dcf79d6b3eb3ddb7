"""Structured Streaming jobs for downloads, freshness checks and reissued address lines."""
