"""Tests for the landfall library."""
