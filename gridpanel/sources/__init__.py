"""Readers for the raw tables and for the text formats the jobs exchange."""
