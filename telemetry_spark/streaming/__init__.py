"""Structured Streaming loads of captured payloads."""
