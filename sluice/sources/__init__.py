"""Readers for tables and text inputs, and the writers the jobs use."""
