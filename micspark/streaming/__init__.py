"""Structured Streaming jobs that update tables incrementally as records arrive.

Records may arrive years late and none may be dropped, so no watermarks are used. Instead, each job's
state is either inherently small or stored in a table. Each job keeps its data and checkpoint in one folder
and resumes when restarted with that folder.
"""
