"""Resumable multi-step pipelines that checkpoint their results."""
