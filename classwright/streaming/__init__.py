"""Streaming jobs that incrementally update tables as files arrive.

Each call processes all new files and returns the updated table. Calling a job again with the same ``output_dir``
resumes from its checkpoint, even after a crash, with exactly-once semantics.
No watermarks are used, so late data is never dropped.
"""
