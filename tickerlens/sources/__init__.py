"""Readers, archive writers and exports."""
