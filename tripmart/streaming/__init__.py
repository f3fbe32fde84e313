"""Structured Streaming jobs that update tables incrementally as trip files arrive."""
