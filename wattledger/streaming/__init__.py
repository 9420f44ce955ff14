"""Structured Streaming jobs. None uses a watermark, because late-arriving invoices must not be dropped."""
