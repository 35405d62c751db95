"""Structured Streaming jobs over incoming Parquet files.

Sales corrections can arrive months late and must never be dropped, so no job sets a watermark.
Results do not depend on arrival order or micro-batch boundaries, and every job resumes from its checkpoint.
"""
