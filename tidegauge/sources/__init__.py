"""Readers for input tables and files, and warehouse table management."""
