"""Tests for the lotbook package."""
