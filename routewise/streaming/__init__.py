"""Structured Streaming jobs over observations that arrive in any order, copies months late."""
