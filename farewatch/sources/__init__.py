"""Readers and writers: named tables, message topics, provider answers, the price table."""
