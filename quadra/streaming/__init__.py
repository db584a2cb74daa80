"""Structured Streaming jobs. Each job resumes from a checkpoint stored alongside its output."""
