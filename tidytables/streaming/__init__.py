"""Structured Streaming jobs: landed tables read as streams, with checkpointed progress."""
