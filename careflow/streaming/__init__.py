"""Structured Streaming monitors over bedside and lab event files."""
