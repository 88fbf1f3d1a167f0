"""Tests for pedalflow."""
