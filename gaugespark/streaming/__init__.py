"""Structured Streaming jobs that keep stored tables up to date.

Loggers resend and backfill data months later, so no job uses a watermark: late data is never dropped,
and results do not depend on how the input is batched or ordered. Each job resumes from its checkpoint.
"""
