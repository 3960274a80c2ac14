"""Tests for the crewlens library."""
