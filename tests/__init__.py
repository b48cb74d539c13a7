"""Test suite for matchmart."""
