"""Structured Streaming jobs: the paired-file inbox and the alert stream."""
