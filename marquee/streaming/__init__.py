"""Structured Streaming jobs: landing product lines and merging the ratings feed as files arrive."""
