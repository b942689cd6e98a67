"""Real-time jobs on Structured Streaming: file sources, keyed sinks fed by micro-batches,
and the shop's live ingestion, state, window, join and lateness jobs."""
