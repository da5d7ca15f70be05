"""Structured Streaming jobs that incrementally update tables as pages, reviews and lookups arrive.

Each job takes its input streams and a folder for its checkpoint and output tables. Restarting it with the same folder
resumes from the checkpoint. Page visits can arrive weeks late and must not be dropped, so no job sets a watermark.
"""
