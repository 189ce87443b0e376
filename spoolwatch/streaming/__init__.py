"""Structured Streaming jobs. Each resumes from its checkpoint and writes its output exactly once."""
