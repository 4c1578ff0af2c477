"""Live tables updated incrementally from the timing feed with Structured Streaming."""
