"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each call processes all new files and returns the stored result. Calling it again with the same
`output_dir` resumes from the checkpoint. Orders can be recorded months late and must not be dropped,
so no job sets a watermark; state that grows with the event logs is kept in tables, not in the state store.
"""
