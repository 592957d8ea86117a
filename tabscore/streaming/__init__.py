"""Structured Streaming jobs over landed raw files: scoring on arrival, intake
counts, watermarked counts, first-seen keys, latest state per key, quarantine."""
