"""Structured Streaming loads that keep warehouse tables up to date."""
