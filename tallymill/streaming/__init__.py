"""Tables maintained by Structured Streaming, with exactly-once semantics across restarts."""
