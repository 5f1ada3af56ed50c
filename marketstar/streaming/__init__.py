"""Structured Streaming jobs: order de-duplication, fact appends and daily GMV."""
