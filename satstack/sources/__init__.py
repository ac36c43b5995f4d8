"""Readers for stored tables and landed API payloads, and table sinks."""
