"""Readers for landed export tables, raw backups and generated import files."""
