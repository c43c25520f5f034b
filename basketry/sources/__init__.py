"""Readers and writers: table folders, JSON drops, CSV exports, word lists."""
