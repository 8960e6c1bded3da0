"""Structured Streaming jobs over landed feed files.

Every job reads a folder of delivery files as a file stream with a declared
schema, keeps its progress in a checkpoint folder and runs with an
``availableNow`` trigger: it processes everything not yet processed and
stops, and a later run resumes where the previous one ended.
"""
