"""Structured Streaming jobs that keep catalog results current as data arrives."""
