"""Structured Streaming jobs: score uploads and keep leaderboards current as data arrives."""
