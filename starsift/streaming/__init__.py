"""Structured Streaming jobs that keep tables current as reviews and deliveries arrive."""
