"""Structured Streaming versions of the validation gate and of payment servicing."""
