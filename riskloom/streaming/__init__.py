"""Structured Streaming jobs. Each takes input and output paths and resumes from its checkpoint."""
