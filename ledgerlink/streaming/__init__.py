"""Structured Streaming jobs of the posting flow: keyed correlation state, exactly-once file sinks."""
