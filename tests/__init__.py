"""Tests for the spoolwatch library."""
