"""Readers of raw tables and landed feed formats, and table/report writers."""
