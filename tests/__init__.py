"""Tests for hitmill."""
