"""Structured Streaming jobs that process new files as they land in a directory.

Responses can arrive days late and must still be processed, so no job uses a watermark. Each job saves its
progress in a ``checkpoint`` directory, and replaying a batch after a restart is idempotent.
"""
