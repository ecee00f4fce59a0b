"""Structured Streaming jobs: cleaning, fact appends, running KPIs and landing monitors."""
