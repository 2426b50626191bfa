"""Structured Streaming jobs that incrementally update the tables of a ``Store``.

Each job takes a streaming DataFrame and a store, and returns the started query. By default it
processes the available data and stops; given a trigger interval ``every``, such as ``"1 minute"``,
it keeps running. Restarted on the same store, it resumes from its checkpoint without double counting.

No job sets a watermark, because each must count rows no matter how late they arrive in the stream.
"""
