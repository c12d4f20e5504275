"""Streaming jobs.

Each ``start_*`` function returns the running query. With ``every=None`` it processes all available
data and stops; with a trigger interval such as ``"10 seconds"`` it runs indefinitely. When
restarted with the same checkpoint, it resumes where it left off. No job uses a watermark, because
pins can arrive days late and must still be processed.
"""
