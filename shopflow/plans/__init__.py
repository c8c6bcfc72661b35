"""Jobs over a folder of clickstream tables: each function takes a session and
the folder holding event_log, event_messages, consumer_offsets and
revenue_snapshot, and returns the job's result as a DataFrame."""
