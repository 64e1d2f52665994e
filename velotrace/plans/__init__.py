"""Composed jobs: the trip job, the report suite, exports and provider runs."""
