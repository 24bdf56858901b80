"""Structured Streaming sources, sinks and jobs for the post feed and landed rating files."""
