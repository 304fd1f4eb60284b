"""Streaming jobs that update tables as new feed files arrive.

Rows can arrive days late and must not be dropped, so these jobs use no watermark. Late data
updates the stored result instead. All writes are idempotent, so a job that is stopped at any
point resumes from its checkpoint without data loss or duplicates.
"""
