"""Structured Streaming jobs. Each produces the same rows as its batch equivalent, regardless of arrival order.

Restatements can arrive months late, so no job uses watermarks or state expiry. The stored table
itself serves as the state, and replaying a micro-batch is idempotent.
"""
