"""Live monitors built on Structured Streaming.

Each monitor has three functions: `start_*` runs it on streaming DataFrames, `read_*` returns its
result table, and `run_stream_*` processes all available logs in a directory and returns that table.
A monitor keeps all its state in its own directory and resumes when restarted with the same one.

No monitor uses a watermark. The logs contain rows that are months late and rows dated 2099, so a
watermark would drop valid rows. State therefore grows with the campaign and is stored on disk.
"""
