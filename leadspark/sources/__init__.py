"""Readers for the raw tables and logs, and writers that check what they wrote."""
