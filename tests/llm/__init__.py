"""Tests for the training data preprocessing operators."""
