"""Structured Streaming jobs over feed topics, with durable, checkpointed sinks."""
