"""Structured Streaming jobs that keep metrics up to date between daily builds."""
