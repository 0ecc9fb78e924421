"""Structured Streaming jobs: order lines cleansed and summarised as raw files arrive."""
