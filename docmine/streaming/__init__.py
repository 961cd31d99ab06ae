"""Incremental jobs on Structured Streaming: new OCR dumps are processed once each."""
