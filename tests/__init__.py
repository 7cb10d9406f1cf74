"""Tests for the kudoscope library."""
