"""Tests for the viewtide library."""
