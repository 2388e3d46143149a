"""Streaming jobs that incrementally update warehouse tables. None uses a watermark, so late data is never dropped."""
