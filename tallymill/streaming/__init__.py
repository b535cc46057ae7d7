"""Structured Streaming sources, fault-tolerant sinks, and the jobs built on them."""
