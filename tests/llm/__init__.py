"""Tests for the corpus jobs. All texts generated by these tests are synthetic."""
