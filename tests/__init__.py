"""Tests for the cubbyhouse library."""
