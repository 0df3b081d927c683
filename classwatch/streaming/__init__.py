"""Structured Streaming form of the monitor: sources, sinks, stages and the supervised whole."""
