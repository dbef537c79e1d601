"""Tests for the ledgerlift library."""
