"""Structured Streaming jobs: running counts, revenue, histories and sketches
over the archived event stream or the topic stream, with state and offsets
checkpointed together so a restart neither loses nor repeats input."""
