"""Tests for the ratingloom library."""
